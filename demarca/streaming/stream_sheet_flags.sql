SELECT release_id, sheet_path,
       count(*) AS n_rows,
       count(*) FILTER (NOT all_ok) AS n_failed,
       bool_and(name_ok) AS name_pass,
       bool_and(code_ok) AS iso_pass,
       bool_and(file_ok) AS exists_pass,
       bool_and(source_ok) AS source_pass,
       bool_and(license_ok AND detail_ok AND license_source_ok) AS license_pass,
       bool_and(data_link_ok) AS link_pass
FROM rule_flags
GROUP BY ALL
