SELECT request_id,
       count(url) AS n_links,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(probe_id) - n_ok AS n_bad,
       count(url) - count(probe_id) AS n_unprobed
FROM (
  SELECT request_id, l.url, probe_id, http_status
  FROM check_requests
  LEFT JOIN (SELECT DISTINCT * FROM current_links) l USING (release_id)
  LEFT JOIN link_probes p ON p.url = l.url AND checked_at <= requested_at
  QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id, l.url ORDER BY checked_at DESC, probe_id DESC)
)
GROUP BY request_id
