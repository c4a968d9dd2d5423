WITH headers AS (
  SELECT DISTINCT release_id, logged_at, fingerprint FROM log_message_split
), found AS (
  SELECT DISTINCT release_id, logged_at, file_name, fingerprint, message FROM log_message_split
)
SELECT f.release_id, f.logged_at, f.file_name,
       coalesce(list(h.fingerprint ORDER BY h.fingerprint) FILTER (h.fingerprint IS NOT NULL), [])
         AS header,
       coalesce(
         list(coalesce(message, '') ORDER BY h.fingerprint) FILTER (h.fingerprint IS NOT NULL), []
       ) AS cells
FROM (SELECT DISTINCT release_id, logged_at, file_name FROM past_logs) f
LEFT JOIN headers h USING (release_id, logged_at)
LEFT JOIN found m
  ON m.release_id = f.release_id AND m.logged_at = f.logged_at AND m.fingerprint = h.fingerprint
 AND m.file_name IS NOT DISTINCT FROM f.file_name
GROUP BY ALL
