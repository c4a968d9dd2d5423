WITH explained AS (
  SELECT file_path, feature_id, in_range, count(*) OVER (PARTITION BY file_path) AS n_in_file,
         greatest(abs(xmin), abs(xmax)) AS x, greatest(abs(ymin), abs(ymax)) AS y,
         CASE WHEN n_points = 0 THEN 'no_points'
              WHEN n_bad > 0 THEN 'bad_point'
              WHEN x <= 180.000001 AND y <= 90.000001 THEN 'rounding'
              WHEN x <= 90 AND y <= 180 THEN 'swapped_axes'
              WHEN xmin >= 0 AND x <= 360 AND y <= 90 THEN 'longitude_0_360'
              WHEN greatest(x, y) > 360 THEN 'projected'
              ELSE 'unexplained' END AS cause
  FROM boundary_features JOIN feature_bounds USING (feature_id)
)
SELECT file_path, cause, count(*) AS n_features, min(feature_id) AS first_feature_id,
       count(*) / n_in_file AS share
FROM explained
WHERE NOT in_range
GROUP BY file_path, cause, n_in_file
