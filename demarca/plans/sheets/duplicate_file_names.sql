SELECT release_id, sheet_path, file_name,
       count(*) AS n_rows,
       min(row_id) AS first_row_id,
       max(row_id) AS last_row_id,
       count(DISTINCT [boundary_level, source_1, source_2, license, license_detail, license_source,
                       data_link, boundary_year, notes]) AS n_variants,
       count(DISTINCT expected_path) AS n_paths
FROM sheet_cells
WHERE file_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
