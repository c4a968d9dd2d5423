SELECT row_id, rule, release_id,
       CASE WHEN found IS NULL THEN 'blank'
            WHEN rule = 'name' THEN 'length'
            WHEN rule = 'code' THEN 'unknown_code'
            WHEN rule = 'file' THEN 'not_found'
            WHEN rule = 'license' THEN 'not_allowed'
            WHEN found IN (SELECT url FROM link_probes) THEN 'bad_status'
            ELSE 'unprobed' END AS reason,
       found
FROM (
  SELECT *,
         CASE rule WHEN 'name' THEN file_name
                   WHEN 'code' THEN file_name[:3]
                   WHEN 'file' THEN expected_path
                   WHEN 'license' THEN license
                   WHEN 'license_source' THEN license_source
                   WHEN 'data_link' THEN data_link END AS found
  FROM rule_outcomes
  WHERE NOT ok
)
