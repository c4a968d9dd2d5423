WITH areas AS (
  SELECT release_id, file_path[instr(file_path, '/') + 1:] AS relative_path, unit_name,
         coalesce(sum(CASE WHEN ring_no = 0 THEN abs(area2) ELSE -abs(area2) END), 0) AS area2
  FROM boundary_features LEFT JOIN ring_area_orientation USING (feature_id)
  GROUP BY ALL
), files AS (
  SELECT DISTINCT release_id, relative_path FROM areas
), compared AS (
  SELECT r.release_id, based_on, n.relative_path
  FROM releases r
  JOIN files n USING (release_id)
  JOIN files o ON o.release_id = based_on AND o.relative_path = n.relative_path
), sides AS (
  SELECT c.release_id, c.relative_path, unit_name,
         max(area2) FILTER (a.release_id = based_on) AS old_area2,
         max(area2) FILTER (a.release_id = c.release_id) AS new_area2
  FROM compared c
  JOIN areas a ON a.relative_path = c.relative_path AND a.release_id IN (c.release_id, based_on)
  WHERE unit_name IS NOT NULL
  GROUP BY ALL
)
SELECT release_id, relative_path, unit_name,
       CASE WHEN old_area2 IS NULL THEN 'added'
            WHEN new_area2 IS NULL THEN 'removed'
            ELSE 'resized' END AS change,
       old_area2, new_area2
FROM sides
WHERE old_area2 IS DISTINCT FROM new_area2
