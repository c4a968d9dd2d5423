SELECT url, n_cells, n_releases, http_status AS last_status, checked_at AS last_checked_at,
       CASE WHEN probe_id IS NULL THEN 'unprobed'
            WHEN NOT link_ok THEN 'failing'
            WHEN timezone('UTC', checked_at)::DATE
               < (SELECT timezone('UTC', max(checked_at))::DATE FROM link_probes) THEN 'stale'
            ELSE 'fresh' END AS state
FROM (
  SELECT url, count(*) AS n_cells, count(DISTINCT release_id) AS n_releases
  FROM current_links GROUP BY url
) LEFT JOIN stream_link_status USING (url)
