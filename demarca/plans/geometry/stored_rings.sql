-- One row per innermost list of any feature.
SELECT feature_id, file_path, geom_type, poly_no, len(polygon) AS n_rings,
       generate_subscripts(polygon, 1)::INT - 1 AS ring_no, unnest(polygon) AS ring
FROM (
  SELECT feature_id, file_path, geom_type,
         generate_subscripts(coords, 1)::INT - 1 AS poly_no, unnest(coords) AS polygon
  FROM boundary_features
)
