-- Distinct route and shape pairs used by trips (both ids present and non-empty).
SELECT DISTINCT route_id, shape_id FROM trips
WHERE route_id IS NOT NULL AND length(route_id) > 0 AND shape_id IS NOT NULL AND length(shape_id) > 0
