SELECT request_id, entry_id, path,
       CASE WHEN is_folder THEN 'create_folder' ELSE 'download' END AS action,
       path IN (SELECT file_path FROM release_files) AS on_disk
FROM check_requests JOIN drive_tree_paths USING (release_id)
WHERE skip_download IS NOT TRUE
  AND (is_folder OR check_boundary IS NOT FALSE
       OR mime_type = 'application/vnd.google-apps.spreadsheet')
