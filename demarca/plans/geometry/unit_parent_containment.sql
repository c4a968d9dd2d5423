WITH corners AS (
  SELECT DISTINCT feature_id, parent_path, x1 AS x, y1 AS y
  FROM sound_segments JOIN parent_layers USING (file_path)
), covered AS (
  SELECT feature_id, parent_id
  FROM (
    SELECT c.*, s.feature_id AS parent_id, y1, y2, west, east,
           sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
    FROM corners c JOIN sound_segments s ON s.file_path = parent_path AND y BETWEEN south AND north
  )
  GROUP BY feature_id, parent_id, x, y
  HAVING bool_or(side = 0 AND x BETWEEN west AND east)
      OR count(*) FILTER ((y1 > y) != (y2 > y) AND side = sign(y2 - y1)) % 2 = 1
), best AS (
  SELECT feature_id, parent_id, count(*) AS n_covered FROM covered GROUP BY feature_id, parent_id
  QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY n_covered DESC, parent_id) = 1
)
SELECT feature_id, count(*) AS n_vertices, parent_id, count(*) - coalesce(n_covered, 0) AS n_outside
FROM corners LEFT JOIN best USING (feature_id)
GROUP BY feature_id, parent_id, n_covered
