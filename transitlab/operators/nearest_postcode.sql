-- Nearest postcode point within 2,000 m of every stop, by brute force.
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
  SELECT stop_id, arg_min(postcode, (distance_m, postcode)) AS postcode, min(distance_m) AS distance_m
  FROM pairs WHERE distance_m <= 2000 GROUP BY stop_id
)
SELECT sp.stop_id, best.postcode, best.distance_m FROM sp LEFT JOIN best USING (stop_id)
