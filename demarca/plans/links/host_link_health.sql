SELECT translate(regexp_extract(url, '://([^/:?#]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       strftime(timezone('UTC', checked_at), '%Y-%m') AS month,
       count(*) AS n_probes,
       count(DISTINCT url) AS n_urls,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status IS NULL) AS n_no_response,
       n_ok / n_probes AS ok_share,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) + 1) // 2] AS median_ms
FROM (SELECT DISTINCT * FROM link_probes)
GROUP BY host, month
