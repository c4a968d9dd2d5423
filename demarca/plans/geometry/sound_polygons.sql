SELECT feature_id, poly_no, count(*)::INT AS n_rings
FROM ring_structure_check
GROUP BY ALL
HAVING bool_and(sound)
