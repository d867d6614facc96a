-- Running haversine distance along each paired drawn route.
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
), pts AS (
  SELECT l.route_id, l.shape_pt_sequence, l.lat, l.lon FROM latest l
  WHERE l.file_kind = 'shape' AND l.lat IS NOT NULL AND l.lon IS NOT NULL
    AND l.route_id IN (SELECT route_id FROM pairs WHERE has_shape AND has_stops)
), steps AS (
  SELECT *, CASE WHEN lag(lat) OVER w IS NULL THEN 0.0 ELSE 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) END AS step,
         row_number() OVER w - 1 AS k
  FROM pts WINDOW w AS (PARTITION BY route_id ORDER BY shape_pt_sequence NULLS LAST, lat, lon)
), cum AS (
  SELECT *, sum(step) OVER (PARTITION BY route_id ORDER BY shape_pt_sequence NULLS LAST, lat, lon
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distance_km
  FROM steps
)
SELECT route_id, shape_pt_sequence, lat, lon, distance_km FROM cum
