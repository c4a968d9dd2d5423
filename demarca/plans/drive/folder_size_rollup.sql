WITH RECURSIVE below AS (
  SELECT entry_id AS folder_id, entry_id, is_folder, byte_size
  FROM distinct_entries WHERE is_folder AND NOT trashed
  UNION
  SELECT folder_id, e.entry_id, e.is_folder, e.byte_size
  FROM below b JOIN entries_by_parent e ON e.parent = b.entry_id
  WHERE b.is_folder AND NOT e.trashed
)
SELECT folder_id,
       count(*) FILTER (is_folder AND entry_id != folder_id) AS n_folders,
       count(*) FILTER (NOT is_folder) AS n_files,
       coalesce(sum(byte_size) FILTER (NOT is_folder), 0)::BIGINT AS total_bytes,
       count(*) FILTER (NOT is_folder AND byte_size IS NULL) AS n_unsized
FROM below
GROUP BY folder_id
