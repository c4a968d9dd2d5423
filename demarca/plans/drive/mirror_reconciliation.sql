WITH drive AS (
  SELECT *, target_path AS file_path FROM mirrored_files WHERE outcome != 'skipped'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY release_id, target_path ORDER BY modified_at DESC, entry_id DESC)
), disk AS (
  SELECT * FROM release_files WHERE NOT is_dir
)
SELECT release_id, file_path,
       CASE WHEN disk.byte_size IS NULL THEN 'not_on_disk'
            WHEN entry_id IS NULL THEN 'not_on_drive'
            WHEN drive.byte_size != disk.byte_size THEN 'size_differs'
            WHEN drive.modified_at > disk.modified_at THEN 'stale' END AS problem,
       entry_id, drive.byte_size AS drive_bytes, disk.byte_size AS disk_bytes
FROM drive FULL JOIN disk USING (release_id, file_path)
WHERE problem IS NOT NULL
