-- Ordered stops of each route and shape's representative trip.
WITH rep AS (
  SELECT route_id, shape_id, min(trip_id) AS trip_id,
         first(trip_headsign ORDER BY trip_id, trip_headsign NULLS FIRST) AS trip_headsign
  FROM trips
  WHERE route_id IS NOT NULL AND length(route_id) > 0 AND shape_id IS NOT NULL AND length(shape_id) > 0
  GROUP BY route_id, shape_id
),
sp AS (
  SELECT stop_id,
         first(stop_lat ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lat,
         first(stop_lon ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_lon,
         first(stop_name ORDER BY (stop_lat IS NULL OR stop_lon IS NULL), stop_lat, stop_lon, stop_name NULLS FIRST) AS stop_name
  FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id
), calls AS (
  SELECT st.trip_id, sp.stop_name, sp.stop_lat, sp.stop_lon, st.stop_sequence
  FROM stop_times st JOIN sp ON st.stop_id = sp.stop_id
  WHERE st.trip_id IN (SELECT trip_id FROM rep)
), lists AS (
  SELECT trip_id,
         list({'stop_name': stop_name, 'stop_lat': stop_lat, 'stop_lon': stop_lon, 'stop_sequence': stop_sequence}
              ORDER BY stop_sequence NULLS FIRST, stop_name NULLS FIRST, stop_lat NULLS FIRST, stop_lon NULLS FIRST) AS stops
  FROM calls GROUP BY trip_id
)
SELECT rep.route_id, rep.shape_id, coalesce(lists.stops, []) AS stops
FROM rep LEFT JOIN lists ON rep.trip_id = lists.trip_id
