WITH listings AS (
  SELECT *, expected_path IN (SELECT file_path FROM release_files WHERE NOT is_dir) AS delivers
  FROM current_cells JOIN releases USING (release_id)
)
SELECT alpha3, level::INT AS level,
       count(DISTINCT release_id) AS n_listed,
       count(DISTINCT release_id) FILTER (delivers) AS n_delivered,
       last(release_id ORDER BY created_at, release_id) FILTER (delivers) AS latest_release
FROM (SELECT DISTINCT alpha3, unnest(range(6)) AS level FROM country_codes WHERE alpha3 IS NOT NULL)
LEFT JOIN listings ON file_name[:3] = alpha3 AND replace(boundary_level, ' ', '') = 'ADM' || level
GROUP BY ALL
