SELECT url, probe_id, checked_at, http_status,
       http_status IS NOT DISTINCT FROM 200 AS link_ok,
       max(checked_at) FILTER (http_status = 200) OVER (PARTITION BY url) AS last_ok_at
FROM link_probes
QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, probe_id DESC) = 1
