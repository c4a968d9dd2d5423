WITH conflicts AS (
  SELECT feature_id, poly_a, poly_b, CASE WHEN n_crossings > 0 THEN 1 ELSE 2 END AS conflict_no
  FROM ring_pair_contacts
  WHERE NOT allowed
  UNION ALL
  SELECT feature_id, least(poly_no, other_poly), greatest(poly_no, other_poly), 3
  FROM vertex_positions
  GROUP BY feature_id, poly_no, ring_no, x, y, other_poly
  HAVING NOT bool_or(lies_on) AND sum(n_crossed) % 2 = 1
)
SELECT c.feature_id, poly_a, poly_b, ['cross', 'shared_edge', 'nested'][min(conflict_no)] AS conflict
FROM conflicts c
JOIN sound_polygons a ON a.feature_id = c.feature_id AND a.poly_no = poly_a
JOIN sound_polygons b ON b.feature_id = c.feature_id AND b.poly_no = poly_b
WHERE poly_a < poly_b
GROUP BY ALL
