WITH failures AS (
  SELECT DISTINCT attempt_id, entry_id, coalesce(http_status, 0) AS http_status,
         json_extract(CASE WHEN json_valid(body) THEN body END, '$.error.errors[0].reason') AS stated
  FROM download_attempts
  WHERE http_status IS DISTINCT FROM 200
)
SELECT f.http_status,
       CASE WHEN json_type(stated) = 'VARCHAR' THEN stated ->> '$' ELSE 'unknown' END AS reason,
       CASE WHEN f.http_status IN (403, 500, 503) THEN 'transient'
            WHEN f.http_status = 0 THEN 'no_response'
            ELSE 'permanent' END AS error_class,
       count(*) AS n_attempts,
       count(DISTINCT entry_id) AS n_entries,
       count(DISTINCT entry_id) FILTER (l.http_status = 200) AS n_recovered
FROM failures f JOIN last_attempts l USING (entry_id)
GROUP BY ALL
