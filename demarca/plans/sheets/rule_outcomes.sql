-- One row per sheet row and rule.
SELECT *,
       unnest(['name', 'code', 'file', 'source', 'license', 'detail', 'license_source', 'data_link'])
         AS rule,
       unnest([name_ok, code_ok, file_ok, source_ok, license_ok, detail_ok, license_source_ok,
               data_link_ok]) AS ok
FROM rule_flags
