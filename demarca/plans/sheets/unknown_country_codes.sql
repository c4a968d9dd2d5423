SELECT file_name[:3] AS prefix,
       count(*) AS n_rows,
       count(DISTINCT release_id) AS n_releases,
       min(row_id) AS first_row_id,
       count(*) FILTER (
         translate(ltrim(file_name, ' ')[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           IN (SELECT alpha3 FROM country_codes)
       ) AS n_mendable
FROM rule_flags
WHERE file_name IS NOT NULL AND NOT code_ok
GROUP BY prefix
