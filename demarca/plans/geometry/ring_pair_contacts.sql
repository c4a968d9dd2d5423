SELECT feature_id,
       rings[1][1] AS poly_a, rings[1][2] AS ring_a, rings[2][1] AS poly_b, rings[2][2] AS ring_b,
       count(*) FILTER (crosses) // 2 AS n_crossings,
       count(*) FILTER (runs_along) // 2 AS n_overlaps,
       count(DISTINCT (other_x, other_y)) FILTER (holds_other) AS n_touch_points,
       n_crossings + n_overlaps = 0 AS allowed
FROM (SELECT *, list_sort([[poly_a, ring_a], [poly_b, ring_b]]) AS rings FROM segment_contacts)
WHERE feature_id = other_id AND NOT same_ring
GROUP BY feature_id, rings
