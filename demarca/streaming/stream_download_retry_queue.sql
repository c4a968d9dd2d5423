SELECT entry_id,
       l.http_status AS last_status,
       count(*) AS n_failures,
       min(a.attempted_at) AS failing_since,
       l.attempted_at + INTERVAL 5 SECONDS AS retry_at
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM download_attempts)
  QUALIFY 0 = count(*) FILTER (http_status = 200) OVER (
    PARTITION BY entry_id ORDER BY attempted_at DESC, attempt_id DESC)
) a
JOIN last_attempts l USING (entry_id)
WHERE l.http_status IN (403, 500, 503)
GROUP BY ALL
