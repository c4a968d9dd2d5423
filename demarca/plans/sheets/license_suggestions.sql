-- DuckDB measures bytes, so each character outside ASCII is first replaced by a single one. That is
-- exact as long as the accepted licenses are ASCII.
WITH texts AS (
  SELECT license, lower(regexp_replace(trim(license, ' '), '[^[:ascii:]]', chr(1), 'g')) AS plain,
         count(row_id) AS n_rows, bool_or(row_id IS NULL) AS accepted
  FROM (SELECT license, row_id FROM sheet_cells UNION ALL SELECT license, NULL FROM license_list)
  WHERE license IS NOT NULL
  GROUP BY ALL
)
SELECT t.license, t.n_rows, a.license AS suggestion, levenshtein(t.plain, a.plain)::INT AS distance
FROM texts t LEFT JOIN texts a ON a.accepted
WHERE NOT t.accepted
QUALIFY row_number() OVER (PARTITION BY t.license ORDER BY distance, suggestion) = 1
