WITH RECURSIVE above AS (
  SELECT entry_id, parent AS ancestor FROM entries_by_parent
  UNION
  SELECT a.entry_id, e.parent FROM above a JOIN entries_by_parent e ON e.entry_id = a.ancestor
), cyclic AS (
  SELECT entry_id FROM above WHERE entry_id = ancestor
)
SELECT e.entry_id,
       bool_or(ancestor = e.entry_id) AS in_cycle,
       bool_or(ancestor != e.entry_id AND ancestor IN (SELECT * FROM cyclic)) AS below_cycle,
       bool_or(coalesce(up.trashed, false)) AS below_trash,
       bool_or(up.entry_id IS NULL) AS dangling,
       count(*) FILTER (up.entry_id != e.entry_id) AS n_ancestors
FROM distinct_entries e
JOIN above USING (entry_id)
LEFT JOIN distinct_entries up ON up.entry_id = ancestor
WHERE NOT e.trashed
GROUP BY e.entry_id
HAVING in_cycle OR below_cycle OR below_trash OR dangling
