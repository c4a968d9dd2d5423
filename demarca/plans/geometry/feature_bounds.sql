SELECT feature_id,
       count(point_no) AS n_points,
       count(point_no) - count(x) AS n_bad,
       min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
       n_points > 0 AND n_bad = 0
         AND xmin >= -180 - 1e-12 AND xmax <= 180 + 1e-12
         AND ymin >= -90 - 1e-12 AND ymax <= 90 + 1e-12 AS in_range
FROM boundary_features LEFT JOIN feature_vertices USING (feature_id)
GROUP BY feature_id
