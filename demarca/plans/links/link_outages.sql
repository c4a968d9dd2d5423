SELECT first(probe_id ORDER BY number) AS first_probe_id,
       url,
       min(checked_at) AS started_at,
       max(checked_at) AS last_failed_at,
       last(http_status ORDER BY number) AS last_status,
       count(*) AS n_probes,
       last(next_at ORDER BY number) AS recovered_at
FROM (
  SELECT *,
         row_number() OVER history AS number,
         count(*) FILTER (http_status = 200) OVER history AS n_successes,
         lead(checked_at) OVER history AS next_at
  FROM (SELECT DISTINCT * FROM link_probes)
  WINDOW history AS (PARTITION BY url ORDER BY checked_at, probe_id)
)
WHERE http_status IS DISTINCT FROM 200
GROUP BY url, n_successes
