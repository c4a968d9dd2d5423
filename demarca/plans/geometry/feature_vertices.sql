SELECT feature_id, poly_no, ring_no, point_no, file_path,
       CASE WHEN abs(point.x) <= 1e9 AND abs(point.y) <= 1e9 THEN point.x END AS x,
       CASE WHEN x IS NOT NULL THEN point.y END AS y,
       floor(x * 1e6 + 0.5)::BIGINT AS xi,
       floor(y * 1e6 + 0.5)::BIGINT AS yi
FROM (
  SELECT feature_id, poly_no, ring_no, file_path,
         generate_subscripts(ring, 1)::INT - 1 AS point_no, unnest(ring) AS point
  FROM stored_rings
)
