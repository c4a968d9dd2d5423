-- The distinct listing responses that are a JSON object with an array of files.
SELECT *, page ->> '$.nextPageToken' AS next_token, json_extract(page, '$.files[*]') AS items
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS page FROM drive_pages)
WHERE json_type(page, '$.files') = 'ARRAY'
