-- Each pair of different segments of one file that share a point, in both orders.
SELECT a.file_path, a.n_segments, a.x1, a.y1, a.x2, a.y2, b.x1 AS other_x, b.y1 AS other_y,
       a.feature_id, a.poly_no AS poly_a, a.ring_no AS ring_a, a.segment AS segment_a,
       b.feature_id AS other_id, b.poly_no AS poly_b, b.ring_no AS ring_b, b.segment AS segment_b,
       a.feature_id = b.feature_id AND poly_a = poly_b AND ring_a = ring_b AS same_ring,
       (b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1) AS a1,
       (b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1) AS a2,
       (a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1) AS b1,
       (a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1) AS b2,
       sign(a1) * sign(a2) < 0 AND sign(b1) * sign(b2) < 0 AS crosses,
       a1 = 0 AND a2 = 0 AND (greatest(a.west, b.west) < least(a.east, b.east)
                           OR greatest(a.south, b.south) < least(a.north, b.north)) AS runs_along,
       b1 = 0 AND b.x1 BETWEEN a.west AND a.east AND b.y1 BETWEEN a.south AND a.north AS holds_other
FROM sound_segments a
JOIN sound_segments b
  ON a.file_path = b.file_path
 AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
WHERE NOT (same_ring AND segment_a = segment_b)
  AND sign(a1) * sign(a2) <= 0 AND sign(b1) * sign(b2) <= 0
