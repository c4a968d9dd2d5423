WITH missing AS (
  SELECT * FROM current_cells
  WHERE expected_path IS NOT NULL
    AND expected_path NOT IN (SELECT file_path FROM release_files WHERE NOT is_dir)
), hints AS (
  SELECT row_id, release_id, expected_path, file_path,
         CASE WHEN is_dir THEN IF(file_path = expected_path, 1, 4)
              WHEN translate(file_path, capitals, lower(capitals))
                 = translate(expected_path, capitals, lower(capitals)) THEN 2
              WHEN split_part(file_path, '/', -1) = file_name THEN 3
              ELSE 4 END AS hint_no
  FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals FROM missing)
  LEFT JOIN release_files USING (release_id)
)
SELECT row_id, release_id, expected_path,
       ['is_folder', 'other_case', 'other_folder', 'absent'][hint_no] AS hint,
       CASE WHEN hint_no < 4 THEN file_path END AS found_path
FROM hints
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY hint_no, file_path) = 1
