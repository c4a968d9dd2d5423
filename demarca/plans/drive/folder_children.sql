WITH clashes AS (
  SELECT parent FROM entries_by_parent WHERE NOT trashed
  GROUP BY parent, entry_name HAVING count(*) > 1
)
SELECT f.entry_id AS folder_id,
       count(*) FILTER (NOT c.trashed AND c.is_folder) AS n_folders,
       count(*) FILTER (NOT c.trashed AND NOT c.is_folder) AS n_files,
       count(*) FILTER (c.trashed) AS n_trashed,
       (SELECT count(*) FROM clashes WHERE clashes.parent = f.entry_id) AS n_clashing_names
FROM distinct_entries f LEFT JOIN entries_by_parent c ON c.parent = f.entry_id
WHERE f.is_folder
GROUP BY f.entry_id
