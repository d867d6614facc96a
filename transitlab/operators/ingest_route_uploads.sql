-- Data lines of every route file's newest good upload.
WITH named AS (
  SELECT *, regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 1) AS route_id,
            regexp_extract(file_name, '^(.*)_generated_(shape|stops)\.csv$', 2) AS file_kind
  FROM route_uploads WHERE regexp_matches(file_name, '^(.*)_generated_(shape|stops)\.csv$')
), split AS (
  SELECT *, list_filter(list_transform(string_split(content, chr(10)), lambda x:
              CASE WHEN x LIKE '%' || chr(13) THEN x[:-2] ELSE x END), lambda x: x <> '') AS lines
  FROM named WHERE content IS NOT NULL
), headed AS (
  SELECT *, list_transform(lines[2:], lambda x: string_split(x, ',')) AS fields FROM split
  WHERE lines[1] = CASE file_kind WHEN 'shape' THEN 'shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon'
                                  ELSE 'stop_id,shape_id,stop_sequence,stop_lat,stop_lon' END
), good AS (
  SELECT * FROM headed
  WHERE len(fields) >= CASE file_kind WHEN 'shape' THEN 2 ELSE 1 END
    AND len(list_filter(fields, lambda f: NOT coalesce(
          len(f) = CASE file_kind WHEN 'shape' THEN 4 ELSE 5 END
          AND regexp_full_match(f[-3], '-?[0-9]+') AND TRY_CAST(f[-3] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[-2], '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(f[-2] AS DOUBLE)) <= 90
          AND regexp_full_match(f[-1], '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(f[-1] AS DOUBLE)) <= 180, false))) = 0
), newest AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
), lined AS (
  SELECT upload_id, route_id, file_kind, unnest(fields) AS f FROM newest
)
SELECT upload_id, route_id, file_kind, f[-4] AS shape_id, CAST(f[-3] AS INTEGER) AS sequence,
       CASE file_kind WHEN 'stops' THEN f[1] END AS stop_id, CAST(f[-2] AS DOUBLE) AS lat, CAST(f[-1] AS DOUBLE) AS lon
FROM lined
