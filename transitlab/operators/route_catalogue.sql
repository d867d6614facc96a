-- Per short route name, the sorted distinct 'headsign (shape)' variants.
WITH rep AS (
  SELECT route_id, shape_id, min(trip_id) AS trip_id,
         first(trip_headsign ORDER BY trip_id, trip_headsign NULLS FIRST) AS trip_headsign
  FROM trips
  WHERE route_id IS NOT NULL AND length(route_id) > 0 AND shape_id IS NOT NULL AND length(shape_id) > 0
  GROUP BY route_id, shape_id
)
SELECT string_split(route_id, ':')[-1] AS route_short_name,
       list_sort(list(DISTINCT coalesce(trip_headsign, 'Unknown') || ' (' || shape_id || ')')) AS variants
FROM rep GROUP BY 1
