SELECT file_path,
       count(*) AS n_features,
       count(*) FILTER (NOT in_range) AS n_out_of_range,
       first(in_range ORDER BY feature_id) AS first_in_range,
       min(feature_id) FILTER (NOT in_range) AS first_out_id,
       min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM boundary_features JOIN feature_bounds USING (feature_id)
GROUP BY file_path
