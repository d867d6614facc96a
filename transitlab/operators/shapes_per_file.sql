-- Distinct shape ids in the latest upload of each shape file.
WITH files AS (
  SELECT *, regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 1) AS route_id,
            regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 2) AS file_kind
  FROM proposal_points
  WHERE regexp_matches(file_name, '^(.*)_generated_(shape|stops)\.csv$')
), latest AS (
  SELECT f.* FROM files f
  JOIN (SELECT file_name, max(uploaded_at) AS m FROM files GROUP BY file_name) x
    ON f.file_name = x.file_name AND f.uploaded_at = x.m
)
SELECT file_name, count(DISTINCT shape_id) AS shape_count, count(DISTINCT shape_id) > 1 AS multiple
FROM latest WHERE file_kind = 'shape' GROUP BY file_name
