WITH versions AS (
  SELECT DISTINCT *, false AS is_change FROM drive_entries
  UNION ALL BY NAME
  SELECT * EXCLUDE (n_sightings), true AS is_change
  FROM drive_listing_load
  WHERE entry_name IS NOT NULL AND mime_type IS NOT NULL
    AND trashed IS NOT NULL AND modified_at IS NOT NULL
)
SELECT * EXCLUDE (is_change),
       CASE WHEN NOT is_change THEN 'kept'
            WHEN count(*) OVER (PARTITION BY entry_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS change
FROM versions
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY modified_at DESC, is_change) = 1
