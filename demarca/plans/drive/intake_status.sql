SELECT release_id,
       count(outcome) AS n_files,
       count(*) FILTER (outcome = 'fetched') AS n_fetched,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'pending') AS n_pending,
       count(*) FILTER (outcome IN ('transient', 'failed')) AS n_failed,
       count(*) FILTER (
         outcome = 'fetched' AND mime_type = 'application/vnd.google-apps.spreadsheet'
       ) AS n_sheets_fetched,
       CASE WHEN n_fetched > 0 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM releases LEFT JOIN mirrored_files USING (release_id)
GROUP BY release_id
