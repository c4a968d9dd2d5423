WITH outlines AS (
  SELECT feature_id, list_sort(list(list_sort([[x1, y1], [x2, y2]]))) AS outline
  FROM sound_segments
  GROUP BY feature_id
)
SELECT feature_id, file_path, unit_name,
       min(feature_id) OVER alike AS original_id, count(*) OVER alike AS n_alike
FROM boundary_features JOIN outlines USING (feature_id)
WINDOW alike AS (PARTITION BY file_path, outline)
QUALIFY feature_id != original_id
