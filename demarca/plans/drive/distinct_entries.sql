SELECT DISTINCT *, mime_type = 'application/vnd.google-apps.folder' AS is_folder
FROM drive_entries
