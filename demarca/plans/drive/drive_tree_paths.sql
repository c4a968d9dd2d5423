WITH RECURSIVE walk AS (
  SELECT release_id, entry_id, release_id AS path, [entry_id] AS trail, is_folder, mime_type
  FROM release_folder_lookup JOIN distinct_entries ON entry_id = folder_id
  UNION ALL
  SELECT release_id, e.entry_id, path || '/' || entry_name, list_append(trail, e.entry_id),
         e.is_folder, e.mime_type
  FROM walk w JOIN entries_by_parent e ON e.parent = w.entry_id
  WHERE w.is_folder AND NOT e.trashed AND NOT list_contains(trail, e.entry_id)
)
SELECT release_id, entry_id, path, min(len(trail) - 1)::INT AS depth, is_folder, mime_type
FROM walk
GROUP BY ALL
