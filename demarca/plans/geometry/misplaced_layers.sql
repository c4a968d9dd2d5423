WITH boxes AS (
  SELECT file_path, split_part(file_path, '/', -1)[:3] AS code,
         min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
  FROM boundary_features JOIN feature_bounds USING (feature_id)
  WHERE in_range
  GROUP BY file_path
), usual AS (
  SELECT code, count(*) AS n_files,
         quantile_disc(xmin, 0.5) AS west, quantile_disc(ymin, 0.5) AS south,
         quantile_disc(xmax, 0.5) AS east, quantile_disc(ymax, 0.5) AS north
  FROM boxes
  GROUP BY code
)
SELECT file_path, code, n_files,
       greatest(xmin - east, west - xmax, ymin - north, south - ymax) AS degrees_off,
       ymin <= east AND west <= ymax AND xmin <= north AND south <= xmax AS axes_swapped
FROM boxes JOIN usual USING (code)
WHERE n_files >= 3 AND degrees_off > 0
