WITH located AS (
  SELECT feature_id, poly_no, ring_no, other_ring, lies_on, NOT lies_on AND n_crossed % 2 = 1 AS inside
  FROM vertex_positions
  WHERE other_poly = poly_no
)
SELECT feature_id, poly_no, ring_no,
       count(*) FILTER (other_ring = 0 AND inside) AS n_inside,
       count(*) FILTER (other_ring = 0 AND lies_on) AS n_on,
       n_distinct - n_inside - n_on AS n_outside,
       min(other_ring) FILTER (other_ring > 0 AND inside) AS nested_in,
       n_outside = 0 AND nested_in IS NULL AS contained
FROM ring_structure_check
SEMI JOIN (SELECT * FROM ring_structure_check WHERE ring_no = 0 AND sound) USING (feature_id, poly_no)
LEFT JOIN located USING (feature_id, poly_no, ring_no)
WHERE ring_no > 0 AND sound
GROUP BY feature_id, poly_no, ring_no, n_distinct
