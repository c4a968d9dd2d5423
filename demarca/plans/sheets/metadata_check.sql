SELECT release_id, row_id, name_ok, code_ok, file_ok, source_ok, license_ok, detail_ok,
       license_source_ok, data_link_ok
FROM current_flags
