SELECT coalesce(country, '*') AS country, rule,
       count(*) AS n_rows,
       count(*) FILTER (NOT ok) AS n_failed,
       count(DISTINCT release_id) FILTER (NOT ok) AS n_releases_failed,
       n_failed / n_rows AS failed_share
FROM (
  SELECT *, CASE WHEN code_ok THEN file_name[:3] ELSE '?' END AS country
  FROM (SELECT * FROM rule_outcomes UNION ALL SELECT *, 'any', all_ok FROM rule_flags)
  SEMI JOIN sheet_pick USING (release_id, sheet_path)
) o
GROUP BY rule, ROLLUP (o.country)
