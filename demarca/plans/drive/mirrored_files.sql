-- Each file below a release's folder, with where it lands and how its download ended.
SELECT release_id, entry_id, e.mime_type, byte_size, modified_at,
       contains(e.mime_type, 'application/vnd.google-apps') AS native,
       path || CASE WHEN NOT native OR contains(e.mime_type, 'form') THEN ''
                    WHEN contains(e.mime_type, 'document') THEN '.docx'
                    WHEN contains(e.mime_type, 'spreadsheet') THEN '.xlsx'
                    WHEN contains(e.mime_type, 'presentation') THEN '.pptx'
                    ELSE '.pdf' END AS target_path,
       CASE WHEN native AND contains(e.mime_type, 'form') THEN 'skipped'
            WHEN attempt_id IS NULL THEN 'pending'
            WHEN http_status = 200 THEN 'fetched'
            WHEN http_status IN (403, 500, 503) THEN 'transient'
            ELSE 'failed' END AS outcome
FROM drive_tree_paths
JOIN distinct_entries e USING (entry_id)
LEFT JOIN last_attempts USING (entry_id)
WHERE NOT e.is_folder
