WITH RECURSIVE chosen AS (
  SELECT listing_id, page_token, next_token, len(items) AS n_items
  FROM readable_pages
  QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id, page_token ORDER BY fetched_at DESC, response_id DESC)
), followed AS (
  SELECT * FROM chosen WHERE page_token IS NULL
  UNION
  SELECT c.* FROM followed f JOIN chosen c ON c.listing_id = f.listing_id AND c.page_token = f.next_token
), chains AS (
  SELECT f.listing_id,
         count(*) AS n_pages,
         sum(f.n_items) AS n_items,
         bool_or(f.next_token IS NULL) AS finishes,
         max(f.next_token) FILTER (c.listing_id IS NULL) AS resume_token
  FROM followed f LEFT JOIN chosen c ON c.listing_id = f.listing_id AND c.page_token = f.next_token
  GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN finishes THEN 'complete'
            WHEN n_pages IS NULL OR resume_token IS NOT NULL THEN 'broken'
            ELSE 'loop' END AS state,
       coalesce(n_pages, 0) AS n_pages,
       coalesce(n_items, 0)::BIGINT AS n_items,
       resume_token
FROM (SELECT DISTINCT listing_id FROM drive_pages) LEFT JOIN chains USING (listing_id)
