-- Population raster cells with bounds; nodata, NaN and NULL as NULL.
SELECT "row", col, 410000.0 + 250.0 * col AS left_e, 480000.0 - 250.0 * "row" AS top_n,
       CASE WHEN value IS NULL OR isnan(value) OR value = -9999 THEN NULL ELSE value END AS value
FROM density_cells
