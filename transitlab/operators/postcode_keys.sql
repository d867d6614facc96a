-- Compact, canonical and estimate keys of every geocoded postcode.
SELECT postcode,
       upper(replace(postcode, ' ', '')) AS compact_key,
       CASE WHEN length(replace(postcode, ' ', '')) >= 3
            THEN upper(substr(replace(postcode, ' ', ''), 1, length(replace(postcode, ' ', '')) - 3)
                       || ' ' || right(replace(postcode, ' ', ''), 3))
            ELSE upper(replace(postcode, ' ', '')) END AS canonical_key,
       CASE WHEN length(postcode) > 7 THEN upper(replace(postcode, ' ', '')) ELSE upper(postcode) END AS estimate_key
FROM postcode_points
