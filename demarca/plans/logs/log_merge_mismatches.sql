SELECT release_id, logged_at, file_name,
       count(*) FILTER (NOT logged) AS n_sheet_rows,
       count(*) FILTER (logged) AS n_log_rows,
       CASE WHEN n_sheet_rows = 0 THEN 'not_in_sheet'
            WHEN n_log_rows = 0 THEN 'not_in_log'
            ELSE 'multiplied' END AS problem,
       n_sheet_rows * n_log_rows AS n_merged
FROM (
  SELECT release_id, logged_at, file_name, true AS logged FROM past_logs
  UNION ALL
  SELECT release_id, logged_at, file_name, false
  FROM current_cells JOIN (SELECT DISTINCT release_id, logged_at FROM past_logs) USING (release_id)
)
GROUP BY release_id, logged_at, file_name
HAVING n_sheet_rows != 1 OR n_log_rows != 1
