-- Smallest trip id and its headsign per route and shape.
WITH rep AS (
  SELECT route_id, shape_id, min(trip_id) AS trip_id,
         first(trip_headsign ORDER BY trip_id, trip_headsign NULLS FIRST) AS trip_headsign
  FROM trips
  WHERE route_id IS NOT NULL AND length(route_id) > 0 AND shape_id IS NOT NULL AND length(shape_id) > 0
  GROUP BY route_id, shape_id
)
SELECT * FROM rep
