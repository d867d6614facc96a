-- Areas of every geocoded postcode matched by its canonical spaced form.
WITH dir AS (
  SELECT pcds AS k,
         CASE WHEN trim(oa21cd) <> '' THEN oa21cd END AS oa21cd,
         CASE WHEN trim(lsoa21cd) <> '' THEN lsoa21cd END AS lsoa21cd,
         CASE WHEN trim(lsoa21nm) <> '' THEN lsoa21nm END AS lsoa21nm
  FROM oa_lookup WHERE pcds IS NOT NULL
), best_dir AS (
  SELECT k, first(oa21cd ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS oa21cd,
            first(lsoa21cd ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21cd,
            first(lsoa21nm ORDER BY oa21cd NULLS LAST, lsoa21cd NULLS LAST, lsoa21nm NULLS LAST) AS lsoa21nm
  FROM dir GROUP BY k
), keyed AS (
  SELECT postcode, upper(replace(postcode, ' ', '')) AS c FROM postcode_points
)
SELECT keyed.postcode, d.oa21cd, d.lsoa21cd, d.lsoa21nm
FROM keyed LEFT JOIN best_dir d
  ON d.k = CASE WHEN length(c) >= 3 THEN substr(c, 1, length(c) - 3) || ' ' || right(c, 3) ELSE c END
