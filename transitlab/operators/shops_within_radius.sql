-- Shop-tagged map features within 500 m of every stop, by brute force.
WITH sp AS (
  SELECT stop_id,
         first(stop_lat ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lat,
         first(stop_lon ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lon
  FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id
),
pairs AS (
  SELECT s.stop_id, 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.stop_lat) / 2), 2) + cos(radians(s.stop_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.stop_lon) / 2), 2)))) AS distance_m
  FROM sp s JOIN (SELECT lat, lon FROM pois WHERE shop IS NOT NULL) p
    ON s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL
)
SELECT sp.stop_id, CAST(count(pairs.stop_id) AS INTEGER) AS shops_nearby_count
FROM sp LEFT JOIN pairs ON sp.stop_id = pairs.stop_id AND pairs.distance_m <= 500
GROUP BY sp.stop_id
