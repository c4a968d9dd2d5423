SELECT r.release_id, file_path AS sheet_path, modified_at,
       count(*) OVER (PARTITION BY r.release_id) AS n_candidates,
       row_number() OVER (PARTITION BY r.release_id ORDER BY modified_at, file_path) AS age_rank
FROM releases r
JOIN release_files f ON file_path = r.release_id || '/metadata/' || split_part(file_path, '/', -1)
WHERE NOT is_dir
