SELECT release_id, row_id, source_path, state,
       CASE WHEN state = 'staged' THEN release_id || '/' || file_name END AS staged_path,
       CASE WHEN state = 'staged' THEN octet_length(content) END AS n_bytes,
       CASE WHEN state = 'staged' THEN md5(content) END AS md5
FROM (
  SELECT c.release_id, row_id, file_name, expected_path AS source_path, content,
         CASE WHEN expected_path IS NULL THEN 'no_path'
              WHEN file_path IS NULL THEN 'missing'
              WHEN content IS NULL THEN 'unreadable'
              WHEN count(content) OVER (PARTITION BY c.release_id, file_name ORDER BY row_id) > 1
                THEN 'duplicate'
              ELSE 'staged' END AS state
  FROM current_cells c LEFT JOIN release_files ON file_path = expected_path AND NOT is_dir
)
