WITH RECURSIVE touches AS (
  SELECT DISTINCT feature_id, poly_a AS poly_no, ring_a, ring_b, other_x, other_y
  FROM segment_contacts
  WHERE feature_id = other_id AND poly_a = poly_b AND ring_a != ring_b AND holds_other
), edges AS (
  SELECT DISTINCT feature_id, poly_no, [other_x, other_y] AS point, unnest([ring_a, ring_b]) AS ring_no
  FROM touches
), reach AS (
  SELECT feature_id, poly_no, ring_no AS origin, ring_no FROM ring_structure_check
  UNION
  SELECT feature_id, poly_no, origin, further.ring_no
  FROM reach
  JOIN edges USING (feature_id, poly_no, ring_no)
  JOIN edges further USING (feature_id, poly_no, point)
), grouped AS (
  SELECT feature_id, poly_no, count(DISTINCT leader) AS n_groups
  FROM (SELECT feature_id, poly_no, origin, min(ring_no) AS leader FROM reach GROUP BY ALL)
  GROUP BY ALL
)
SELECT feature_id, poly_no, n_rings,
       count(DISTINCT point) AS n_touch_points,
       n_groups,
       count(point) - n_rings - n_touch_points + n_groups AS n_loops,
       n_loops > 0 AS split
FROM sound_polygons JOIN grouped USING (feature_id, poly_no) LEFT JOIN edges USING (feature_id, poly_no)
WHERE n_rings > 1
GROUP BY feature_id, poly_no, n_rings, n_groups
