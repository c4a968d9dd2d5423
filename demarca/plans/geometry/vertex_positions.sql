-- Each distinct vertex of a ring against each other ring of its feature that is level with it.
SELECT feature_id, poly_no, ring_no, x, y, other_poly, other_ring,
       bool_or(side = 0 AND x BETWEEN west AND east) AS lies_on,
       count(*) FILTER ((y1 > y) != (y2 > y) AND side = sign(y2 - y1)) AS n_crossed
FROM (
  SELECT v.*, s.poly_no AS other_poly, s.ring_no AS other_ring, y1, y2, west, east,
         sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
  FROM (SELECT DISTINCT feature_id, poly_no, ring_no, x1 AS x, y1 AS y FROM sound_segments) v
  JOIN sound_segments s
    ON s.feature_id = v.feature_id AND y BETWEEN south AND north
   AND (s.poly_no != v.poly_no OR s.ring_no != v.ring_no)
)
GROUP BY ALL
