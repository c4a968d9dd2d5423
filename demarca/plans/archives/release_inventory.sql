SELECT release_id,
       CASE WHEN is_dir OR len(split(file_path, '/')) > 2 THEN split_part(file_path, '/', 2)
            ELSE '' END AS top_folder,
       count(*) FILTER (is_dir) AS n_folders,
       count(*) FILTER (NOT is_dir) AS n_files,
       count(*) FILTER (file_path IN (SELECT file_path FROM zip_files)) AS n_archives,
       count(*) FILTER (NOT is_dir AND byte_size = 0) AS n_empty,
       coalesce(sum(byte_size) FILTER (NOT is_dir), 0)::BIGINT AS total_bytes,
       max(modified_at) FILTER (NOT is_dir) AS newest_at
FROM release_files
GROUP BY release_id, top_folder
