-- Per LSOA, postcodes and residents within 400 m of a stop averaging at
-- least four buses per hour, by brute force over all postcode-stop pairs.
WITH st AS (
  SELECT trip_id, stop_id,
         regexp_replace(arrival_time, '^\s+|\s+$', '', 'g') AS a
  FROM stop_times
), secs AS (
  SELECT trip_id, stop_id,
         CASE WHEN regexp_matches(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$') THEN
           TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 1) AS BIGINT) * 3600
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 2) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(a, '^([0-9]+):([0-5][0-9]):([0-5][0-9])$', 3) AS BIGINT)
         END AS arrival_s
  FROM st
), days AS (
  SELECT service_id, 'monday' AS day_of_week FROM calendar WHERE monday = 1
  UNION ALL SELECT service_id, 'tuesday' FROM calendar WHERE tuesday = 1
  UNION ALL SELECT service_id, 'wednesday' FROM calendar WHERE wednesday = 1
  UNION ALL SELECT service_id, 'thursday' FROM calendar WHERE thursday = 1
  UNION ALL SELECT service_id, 'friday' FROM calendar WHERE friday = 1
  UNION ALL SELECT service_id, 'saturday' FROM calendar WHERE saturday = 1
  UNION ALL SELECT service_id, 'sunday' FROM calendar WHERE sunday = 1
), summary AS (
  SELECT s.stop_id, d.day_of_week, count(s.arrival_s) AS n,
         max(s.arrival_s) - min(s.arrival_s) AS w
  FROM secs s JOIN trips t ON s.trip_id = t.trip_id
              JOIN days d ON t.service_id = d.service_id
  GROUP BY s.stop_id, d.day_of_week
), rated AS (
  SELECT stop_id,
         CASE WHEN n = 0 THEN NULL
              WHEN w = 0 THEN n * 10000
              ELSE (2 * n * 36000000 + w) // (2 * w) END AS rate_e4
  FROM summary
), freq AS (
SELECT x.stop_id,
       sum(r.rate_e4)::DOUBLE / count(r.rate_e4) / 10000.0 AS avg_weekly_frequency_per_hour
FROM (SELECT DISTINCT stop_id FROM stops WHERE stop_id IS NOT NULL) x
LEFT JOIN rated r ON x.stop_id = r.stop_id
GROUP BY x.stop_id
), sp AS (
  SELECT stop_id,
         first(stop_lat ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lat,
         first(stop_lon ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lon
  FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id
), busy AS (
  SELECT sp.stop_id, sp.stop_lat, sp.stop_lon
  FROM sp JOIN freq ON sp.stop_id = freq.stop_id
  WHERE freq.avg_weekly_frequency_per_hour >= 4 AND sp.stop_lat IS NOT NULL AND sp.stop_lon IS NOT NULL
), places AS (
  SELECT postcode, lat, lon FROM postcode_points WHERE postcode IS NOT NULL
), near AS (
  SELECT DISTINCT p.postcode, p.lat, p.lon
  FROM places p JOIN busy b ON p.lat IS NOT NULL AND p.lon IS NOT NULL
  WHERE 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - b.stop_lat) / 2), 2) + cos(radians(b.stop_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - b.stop_lon) / 2), 2)))) <= 400
), est AS (
  SELECT upper(postcode) AS k, min(total) AS pop FROM postcode_estimates
  WHERE postcode IS NOT NULL GROUP BY upper(postcode)
), dir AS (
  SELECT upper(replace(pcds, ' ', '')) AS k,
         CASE WHEN trim(oa21cd) <> '' THEN oa21cd END AS oa21cd,
         CASE WHEN trim(lsoa21cd) <> '' THEN lsoa21cd END AS lsoa21cd,
         CASE WHEN trim(lsoa21nm) <> '' THEN lsoa21nm END AS lsoa21nm
  FROM oa_lookup WHERE pcds IS NOT NULL
), best_dir AS (
  SELECT k, first(lsoa21cd ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21cd,
            first(lsoa21nm ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21nm
  FROM dir GROUP BY k
), flagged AS (
  SELECT d.lsoa21cd, d.lsoa21nm, e.pop, n.postcode IS NOT NULL AS is_near
  FROM places p
  LEFT JOIN est e ON e.k = CASE WHEN length(p.postcode) > 7 THEN upper(replace(p.postcode, ' ', '')) ELSE upper(p.postcode) END
  LEFT JOIN best_dir d ON d.k = upper(replace(p.postcode, ' ', ''))
  LEFT JOIN near n ON n.postcode = p.postcode AND n.lat = p.lat AND n.lon = p.lon
)
SELECT lsoa21cd, min(lsoa21nm) AS lsoa21nm, count(*) AS postcodes,
       count(*) FILTER (WHERE is_near) AS postcodes_near_frequent_stop,
       CAST(coalesce(sum(pop), 0) AS BIGINT) AS residents,
       CAST(coalesce(sum(pop) FILTER (WHERE is_near), 0) AS BIGINT) AS residents_near_frequent_stop,
       CASE WHEN coalesce(sum(pop), 0) > 0
            THEN coalesce(sum(pop) FILTER (WHERE is_near), 0)::DOUBLE / sum(pop) END AS resident_share
FROM flagged
GROUP BY lsoa21cd
