WITH RECURSIVE walk AS (
  SELECT release_id, created_at, [release_id] AS trail, based_on FROM releases
  UNION ALL
  SELECT w.release_id, w.created_at, list_append(trail, r.release_id), r.based_on
  FROM walk w JOIN releases r ON r.release_id = w.based_on
  WHERE NOT list_contains(trail, r.release_id)
), longest AS (
  SELECT *, list_contains(trail, based_on) IS TRUE AS loops
  FROM walk
  QUALIFY len(trail) = max(len(trail)) OVER (PARTITION BY release_id)
)
SELECT release_id,
       CASE WHEN loops THEN 'cycle' WHEN based_on IS NULL THEN 'root' ELSE 'lost' END AS ending,
       CASE WHEN NOT loops THEN trail[-1] END AS root_id,
       CASE WHEN NOT loops THEN len(trail) - 1 END::INT AS generation,
       NOT loops AND 1 = row_number() OVER (
         PARTITION BY root_id ORDER BY created_at DESC, release_id DESC) AS is_latest
FROM longest
