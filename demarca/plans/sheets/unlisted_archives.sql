SELECT file_path, release_id, byte_size,
       CASE WHEN release_id NOT IN (SELECT release_id FROM candidate_sheets) THEN 'no_sheet'
            WHEN EXISTS (
              SELECT * FROM current_cells c
              WHERE c.release_id = z.release_id AND c.file_name = split_part(file_path, '/', -1)
            ) THEN 'other_folder'
            WHEN file_path IN (SELECT expected_path FROM sheet_cells) THEN 'older_sheet'
            ELSE 'unlisted' END AS reason
FROM zip_files z
WHERE NOT EXISTS (SELECT * FROM current_cells WHERE expected_path = file_path)
