SELECT release_id,
       count(entry_id) OVER (PARTITION BY release_id) AS n_candidates,
       entry_id AS folder_id,
       entry_name AS folder_name,
       coalesce(entry_name = release_id, false) AS exact_name
FROM releases
LEFT JOIN (SELECT * FROM distinct_entries WHERE is_folder) ON contains(entry_name, release_id)
QUALIFY 1 = row_number() OVER (
  PARTITION BY release_id ORDER BY length(entry_name), entry_name, entry_id)
