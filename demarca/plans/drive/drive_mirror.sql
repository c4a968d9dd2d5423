SELECT release_id, entry_id, target_path, outcome,
       outcome = 'fetched' AND 1 < row_number() OVER (
         PARTITION BY release_id, target_path, outcome ORDER BY modified_at DESC, entry_id DESC
       ) AS overwritten
FROM mirrored_files
