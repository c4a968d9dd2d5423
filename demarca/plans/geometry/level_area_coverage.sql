WITH areas AS (
  SELECT file_path, count(DISTINCT feature_id) AS n_features,
         coalesce(sum(CASE WHEN ring_no = 0 THEN abs(area2) ELSE -abs(area2) END), 0) AS area2
  FROM boundary_features LEFT JOIN ring_area_orientation USING (feature_id)
  GROUP BY file_path
)
SELECT own.file_path, parent_path, own.n_features,
       CASE WHEN coarser.area2 > 0 THEN own.area2::DOUBLE / coarser.area2::DOUBLE END AS coverage,
       CASE WHEN coverage < 0.99 THEN 'gap'
            WHEN coverage > 1.01 THEN 'excess'
            WHEN coverage IS NOT NULL THEN 'complete'
            ELSE 'unknown' END AS state
FROM parent_layers
JOIN areas own USING (file_path)
JOIN areas coarser ON coarser.file_path = parent_path
