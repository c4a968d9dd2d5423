-- Each point with the one before it.
SELECT *, lag(xi) OVER ring AS last_xi, lag(yi) OVER ring AS last_yi
FROM feature_vertices
WINDOW ring AS (PARTITION BY feature_id, poly_no, ring_no ORDER BY point_no)
