SELECT timezone('UTC', date_trunc('hour', timezone('UTC', attempted_at))) AS hour_start,
       count(*) AS n_attempts,
       count(*) FILTER (http_status = 200) AS n_fetched,
       count(*) FILTER (http_status IN (403, 500, 503)) AS n_transient,
       n_attempts - n_fetched - n_transient AS n_failed
FROM (SELECT DISTINCT * FROM download_attempts)
GROUP BY hour_start
