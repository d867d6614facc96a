-- Distance along the route of every drawn stop, by brute force over all segments.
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
), segs AS (
  SELECT route_id, k, lat AS lat1, lon AS lon1,
         lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, distance_km AS cum_km
  FROM cum WINDOW w AS (PARTITION BY route_id ORDER BY shape_pt_sequence NULLS LAST, lat, lon)
), st AS (
  SELECT route_id, stop_id, lat, lon FROM latest
  WHERE file_kind = 'stops' AND route_id IN (SELECT route_id FROM pairs WHERE has_shape AND has_stops)
), proj AS (
  SELECT st.route_id, s.k, s.cum_km, s.lat1, s.lon1, st.lat AS slat, st.lon AS slon,
         s.lat2 - s.lat1 AS dx, s.lon2 - s.lon1 AS dy
  FROM (SELECT DISTINCT route_id, lat, lon FROM st) st JOIN segs s ON st.route_id = s.route_id AND s.lat2 IS NOT NULL
), t AS (
  SELECT *, CASE WHEN dx * dx + dy * dy = 0 THEN 0.0
                 ELSE greatest(0.0, least(1.0, ((slat - lat1) * dx + (slon - lon1) * dy) / (dx * dx + dy * dy))) END AS t
  FROM proj
), c AS (
  SELECT *, lat1 + t * dx AS clat, lon1 + t * dy AS clon FROM t
), cand AS (
  SELECT route_id, slat, slon, k,
         cum_km + 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(clat - lat1) / 2), 2)
             + cos(radians(lat1)) * cos(radians(clat)) * pow(sin(radians(clon - lon1) / 2), 2)))) AS cand_km,
         (slat - clat) * (slat - clat) + (slon - clon) * (slon - clon) AS d2
  FROM c
), located AS (
  SELECT route_id, slat, slon, min(cand_km) AS distance_along_route_km,
         arg_min(cand_km, (d2, k)) AS nearest_along_km
  FROM cand GROUP BY route_id, slat, slon
)
SELECT st.route_id, st.stop_id, l.distance_along_route_km, l.nearest_along_km
FROM st LEFT JOIN located l ON st.route_id = l.route_id AND st.lat = l.slat AND st.lon = l.slon
