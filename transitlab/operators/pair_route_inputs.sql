-- Pairing of each drawn route's shape and stops files.
WITH files AS (
  SELECT *, regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 1) AS route_id,
            regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 2) AS file_kind
  FROM proposal_points
  WHERE regexp_matches(file_name, '^(.*)_generated_(shape|stops)\.csv$')
), pairs AS (
  SELECT route_id, bool_or(file_kind = 'shape') AS has_shape, bool_or(file_kind = 'stops') AS has_stops
  FROM files GROUP BY route_id
)
SELECT route_id, has_shape, has_stops,
       CASE WHEN has_shape AND has_stops THEN 'paired' WHEN has_shape THEN 'missing_stops'
            ELSE 'missing_shape' END AS status
FROM pairs
