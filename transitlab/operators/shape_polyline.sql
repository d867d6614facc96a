-- Ordered [lat, lon] points per shape with the first point as centre.
SELECT shape_id,
       list([shape_pt_lat, shape_pt_lon] ORDER BY shape_pt_sequence NULLS FIRST, shape_pt_lat, shape_pt_lon) AS points,
       first(shape_pt_lat ORDER BY shape_pt_sequence NULLS FIRST, shape_pt_lat, shape_pt_lon) AS centre_lat,
       first(shape_pt_lon ORDER BY shape_pt_sequence NULLS FIRST, shape_pt_lat, shape_pt_lon) AS centre_lon
FROM shapes
WHERE shape_id IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL
GROUP BY shape_id
