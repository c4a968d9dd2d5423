SELECT sha256(content) AS sha256,
       octet_length(content) AS n_bytes,
       count(*) AS n_copies,
       count(DISTINCT release_id) AS n_releases,
       count(DISTINCT split_part(file_path, '/', -1)) AS n_names,
       first(file_path ORDER BY modified_at, file_path) AS first_path,
       n_bytes * (n_copies - 1) AS spare_bytes
FROM zip_files
WHERE content IS NOT NULL
GROUP BY content
HAVING count(*) > 1
