WITH files AS (
  SELECT release_id, file_path[instr(file_path, '/') + 1:] AS relative_path, byte_size, content
  FROM zip_files
  QUALIFY row_number() OVER (PARTITION BY release_id, relative_path ORDER BY file_path) = 1
), pairs AS (
  SELECT release_id, based_on FROM releases WHERE based_on IN (SELECT release_id FROM releases)
)
SELECT release_id, relative_path, based_on,
       CASE WHEN o.byte_size IS NULL THEN 'added'
            WHEN n.byte_size IS NULL THEN 'removed'
            WHEN o.content IS NULL OR n.content IS NULL THEN 'unknown'
            WHEN o.content = n.content THEN 'unchanged'
            ELSE 'changed' END AS change,
       o.byte_size AS old_bytes, n.byte_size AS new_bytes
FROM (SELECT * FROM pairs JOIN files USING (release_id)) n
FULL JOIN (
  SELECT p.*, f.* EXCLUDE (release_id) FROM pairs p JOIN files f ON f.release_id = based_on
) o USING (release_id, based_on, relative_path)
