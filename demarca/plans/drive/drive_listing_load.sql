SELECT item ->> 'id' AS entry_id,
       item ->> 'name' AS entry_name,
       item ->> 'mimeType' AS mime_type,
       try_cast(item -> 'parents' AS VARCHAR[]) AS parents,
       try_cast(item ->> 'trashed' AS BOOLEAN) AS trashed,
       try_cast(regexp_extract(item ->> 'size', '^[0-9]+$') AS BIGINT) AS byte_size,
       try_cast(item ->> 'modifiedTime' AS TIMESTAMPTZ) AS modified_at,
       count(*) OVER (PARTITION BY entry_id) AS n_sightings
FROM listed_items
WHERE entry_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY entry_id
  ORDER BY modified_at DESC NULLS LAST, fetched_at DESC, response_id DESC, item_no DESC)
