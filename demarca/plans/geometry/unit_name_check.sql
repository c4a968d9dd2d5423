SELECT feature_id, file_path, unit_name,
       CASE WHEN coalesce(plain, '') = '' THEN 'missing'
            WHEN n_units > 1 THEN 'repeated'
            WHEN unit_name != trim(unit_name, ' ') THEN 'padded' END AS problem,
       CASE WHEN problem = 'repeated' THEN least_id END AS first_id
FROM (
  SELECT *, count(*) OVER namesakes AS n_units, min(feature_id) OVER namesakes AS least_id
  FROM (
    SELECT feature_id, file_path, unit_name,
           translate(trim(unit_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM boundary_features
  )
  WINDOW namesakes AS (PARTITION BY file_path, plain)
)
WHERE problem IS NOT NULL
