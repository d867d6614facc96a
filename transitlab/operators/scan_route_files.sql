-- Inventory of drawn-route upload files.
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
SELECT f.file_name, any_value(f.route_id) AS route_id, any_value(f.file_kind) AS file_kind,
       (SELECT count(*) FROM latest l WHERE l.file_name = f.file_name) AS row_count,
       max(f.uploaded_at) AS last_uploaded_at, count(DISTINCT f.uploaded_at) AS uploads
FROM files f GROUP BY f.file_name
