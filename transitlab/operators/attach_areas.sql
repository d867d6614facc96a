-- Nearest postcode of every stop with its output area and LSOA.
WITH sp AS (
  SELECT stop_id,
         first(stop_lat ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lat,
         first(stop_lon ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lon
  FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id
),
pairs AS (
  SELECT s.stop_id, p.postcode, 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.stop_lat) / 2), 2) + cos(radians(s.stop_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.stop_lon) / 2), 2)))) AS distance_m
  FROM sp s JOIN postcode_points p ON s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL
), best AS (
  SELECT stop_id, arg_min(postcode, (distance_m, postcode)) AS postcode
  FROM pairs WHERE distance_m <= 2000 GROUP BY stop_id
), dir AS (
  SELECT upper(replace(pcds, ' ', '')) AS k,
         CASE WHEN trim(oa21cd) <> '' THEN oa21cd END AS oa21cd,
         CASE WHEN trim(lsoa21cd) <> '' THEN lsoa21cd END AS lsoa21cd,
         CASE WHEN trim(lsoa21nm) <> '' THEN lsoa21nm END AS lsoa21nm
  FROM oa_lookup WHERE pcds IS NOT NULL
), best_dir AS (
  SELECT k, first(oa21cd ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS oa21cd,
            first(lsoa21cd ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21cd,
            first(lsoa21nm ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21nm
  FROM dir GROUP BY k
)
SELECT sp.stop_id, best.postcode, d.oa21cd, d.lsoa21cd, d.lsoa21nm
FROM sp LEFT JOIN best USING (stop_id)
LEFT JOIN best_dir d ON upper(replace(best.postcode, ' ', '')) = d.k
