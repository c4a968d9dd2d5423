-- Each item of each readable listing response.
SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
FROM readable_pages
