-- The features in which a piece of one polygon's outline runs through another polygon. Segments are
-- cut where other rings touch them, and the middle of each piece is tested, in doubled coordinates.
WITH stops AS (
  SELECT feature_id, poly_no, ring_no, segment, unnest([x1, x2]) AS x, unnest([y1, y2]) AS y
  FROM sound_segments
  WHERE feature_id IN (SELECT feature_id FROM sound_polygons WHERE poly_no > 0)
  UNION
  SELECT feature_id, poly_a, ring_a, segment_a, other_x, other_y
  FROM segment_contacts
  WHERE feature_id = other_id AND holds_other AND poly_a != poly_b
), middles AS (
  SELECT DISTINCT feature_id, poly_no, x + lead(x) OVER along AS x, y + lead(y) OVER along AS y
  FROM stops
  WINDOW along AS (PARTITION BY feature_id, poly_no, ring_no, segment ORDER BY stops.x, stops.y)
)
SELECT DISTINCT m.feature_id
FROM middles m JOIN sound_segments s ON s.feature_id = m.feature_id AND s.poly_no != m.poly_no
WHERE (2 * y1 > y) != (2 * y2 > y)
  AND sign((x2 - x1) * (y - 2 * y1) - (y2 - y1) * (x - 2 * x1)) = sign(y2 - y1)
GROUP BY m.feature_id, m.poly_no, x, y, s.poly_no
HAVING count(*) % 2 = 1
