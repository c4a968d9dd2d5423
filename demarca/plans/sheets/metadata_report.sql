SELECT release_id, check_name,
       count(row_id) AS n_rows,
       count(*) FILTER (NOT ok) AS n_failed,
       min(row_id) FILTER (NOT ok) AS first_failed_row,
       CASE WHEN n_failed = 0 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM (
  SELECT release_id, row_id,
         unnest(['name', 'iso', 'exists', 'source', 'license', 'link', 'overall']) AS check_name,
         unnest([name_ok, code_ok, file_ok, source_ok, license_ok AND detail_ok AND license_source_ok,
                 data_link_ok, all_ok]) AS ok
  FROM sheet_pick LEFT JOIN rule_flags USING (release_id, sheet_path)
  WHERE sheet_path IS NOT NULL
)
GROUP BY release_id, check_name
