WITH per_name AS (
  SELECT release_id, file_name, rule, bool_and(ok) AS ok
  FROM rule_outcomes SEMI JOIN sheet_pick USING (release_id, sheet_path)
  GROUP BY ALL
)
SELECT r.release_id, n.file_name, n.rule, based_on,
       CASE WHEN o.ok THEN 'regressed' WHEN n.ok THEN 'fixed' ELSE 'persists' END AS change
FROM releases r
JOIN per_name n USING (release_id)
JOIN per_name o ON o.release_id = based_on AND o.file_name = n.file_name AND o.rule = n.rule
WHERE NOT n.ok OR NOT o.ok
