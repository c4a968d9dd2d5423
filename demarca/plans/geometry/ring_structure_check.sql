SELECT feature_id, poly_no, ring_no,
       count(point_no) AS n_points,
       count(point_no) - count(xi) AS n_bad,
       count(DISTINCT (xi, yi)) FILTER (xi IS NOT NULL) AS n_distinct,
       count(*) FILTER (xi = last_xi AND yi = last_yi) AS n_repeats,
       (n_points > 1 AND first(xi ORDER BY point_no) = last(xi ORDER BY point_no)
                     AND first(yi ORDER BY point_no) = last(yi ORDER BY point_no)) IS TRUE AS closed,
       n_bad = 0 AND closed AND n_distinct > 2 AS sound
FROM stored_rings LEFT JOIN ring_steps USING (feature_id, poly_no, ring_no)
WHERE geom_type IN ('Polygon', 'MultiPolygon')
GROUP BY feature_id, poly_no, ring_no
