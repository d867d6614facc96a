-- Per trip: sum over its visits of 5 + 5 ln(1 + shops within 500 m of the stop).
WITH sp AS (
  SELECT stop_id,
         first(stop_lat ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lat,
         first(stop_lon ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lon
  FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id
), shops AS (
  SELECT s.stop_id, count(*) AS n
  FROM sp s JOIN (SELECT lat, lon FROM pois WHERE shop IS NOT NULL) p
    ON s.stop_lat IS NOT NULL AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.stop_lat) / 2), 2) + cos(radians(s.stop_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.stop_lon) / 2), 2)))) <= 500
  GROUP BY s.stop_id
), visits AS (
  SELECT st.trip_id, 5 + 5 * ln(1 + coalesce(shops.n, 0)) AS dwell
  FROM stop_times st LEFT JOIN shops ON st.stop_id = shops.stop_id
)
SELECT t.trip_id, coalesce(sum(v.dwell), 0.0) AS estimated_total_idle_seconds
FROM (SELECT DISTINCT trip_id FROM trips WHERE trip_id IS NOT NULL) t
LEFT JOIN visits v ON t.trip_id = v.trip_id
GROUP BY t.trip_id
