SELECT release_id, logged_at, file_name, severity, md5(message) AS fingerprint, message,
       count(*) AS n_times
FROM (
  SELECT *, 'error' AS severity, trim(unnest(split(error_text, '|')), ' ') AS message FROM past_logs
  UNION ALL
  SELECT *, 'warning', trim(unnest(split(warning_text, '|')), ' ') FROM past_logs
)
WHERE length(message) > 10
GROUP BY ALL
