WITH RECURSIVE borders AS (
  SELECT feature_id, file_path, list_sort([[x1, y1], [x2, y2]]) AS border FROM sound_segments
), neighbours AS (
  SELECT DISTINCT a.feature_id, b.feature_id AS other_id
  FROM borders a JOIN borders b USING (file_path, border)
  WHERE a.feature_id != b.feature_id
), reach AS (
  -- The least id of a group is among those that have no lesser neighbour.
  SELECT feature_id AS origin, feature_id FROM boundary_features
  WHERE feature_id NOT IN (SELECT feature_id FROM neighbours WHERE other_id < feature_id)
  UNION
  SELECT origin, other_id FROM reach JOIN neighbours USING (feature_id)
)
SELECT feature_id,
       (SELECT count(*) FROM neighbours n WHERE n.feature_id = g.feature_id) AS n_neighbours,
       group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT feature_id, min(origin) AS group_id FROM reach GROUP BY feature_id) g
