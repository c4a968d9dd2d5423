-- Each file with that of the next coarser level of the same release and country.
WITH layers AS (
  SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS release,
         file_path[-12:-10] AS code, file_path[-5] AS level
  FROM boundary_features
  WHERE regexp_full_match(file_path, '[^/]*/ADM[0-9]/[A-Z]{3}_ADM[0-9]\.zip')
    AND file_path[-14] = file_path[-5]
)
SELECT c.file_path, arg_max(p.file_path, p.level) AS parent_path
FROM layers c JOIN layers p ON p.release = c.release AND p.code = c.code AND p.level < c.level
GROUP BY ALL
