-- All sheet rows with the outcome of the eight rules.
SELECT *,
       name_ok AND code_ok AND file_ok AND source_ok AND license_ok AND detail_ok
         AND license_source_ok AND data_link_ok AS all_ok
FROM (
  SELECT *,
         (length(file_name) = 12) IS TRUE AS name_ok,
         (file_name[:3] IN (SELECT alpha3 FROM country_codes)) IS TRUE AS code_ok,
         (expected_path IN (SELECT file_path FROM release_files)) IS TRUE AS file_ok,
         source_1 IS NOT NULL OR source_2 IS NOT NULL AS source_ok,
         (license IN (SELECT license FROM license_list)) IS TRUE AS license_ok,
         license IS DISTINCT FROM 'Other' OR license_detail IS NOT NULL AS detail_ok,
         (license_source IN (SELECT url FROM stream_link_status WHERE link_ok)) IS TRUE
           AS license_source_ok,
         (data_link IN (SELECT url FROM stream_link_status WHERE link_ok)) IS TRUE AS data_link_ok
  FROM sheet_cells
)
