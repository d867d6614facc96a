-- Acceptance of each drawn route by its latest files.
WITH files AS (
  SELECT *, regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 1) AS route_id,
            regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 2) AS file_kind
  FROM proposal_points
  WHERE regexp_matches(file_name, '^(.*)_generated_(shape|stops)\.csv$')
), latest AS (
  SELECT f.* FROM files f
  JOIN (SELECT file_name, max(uploaded_at) AS m FROM files GROUP BY file_name) x
    ON f.file_name = x.file_name AND f.uploaded_at = x.m
), pairs AS (
  SELECT route_id, bool_or(file_kind = 'shape') AS has_shape, bool_or(file_kind = 'stops') AS has_stops
  FROM files GROUP BY route_id
),
counts AS (
  SELECT route_id,
         count(*) FILTER (WHERE file_kind = 'shape' AND lat IS NOT NULL AND lon IS NOT NULL) AS n_points,
         count(*) FILTER (WHERE file_kind = 'stops' AND lat IS NOT NULL AND lon IS NOT NULL) AS n_stops
  FROM latest GROUP BY route_id
)
SELECT p.route_id, coalesce(c.n_points, 0) AS n_points, coalesce(c.n_stops, 0) AS n_stops,
       CASE WHEN NOT p.has_shape THEN 'no_shape_file' WHEN NOT p.has_stops THEN 'no_stops_file'
            WHEN coalesce(c.n_points, 0) < 2 THEN 'too_few_points'
            WHEN coalesce(c.n_stops, 0) = 0 THEN 'no_stops' ELSE 'accepted' END AS status
FROM pairs p LEFT JOIN counts c USING (route_id)
