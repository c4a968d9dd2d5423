SELECT feature_id, file_path, poly_no, ring_no,
       (row_number() OVER (ring ORDER BY point_no) - 1)::INT AS segment,
       count(*) OVER ring AS n_segments,
       last_xi::HUGEINT AS x1, last_yi::HUGEINT AS y1, xi::HUGEINT AS x2, yi::HUGEINT AS y2,
       least(last_xi, xi) AS west, greatest(last_xi, xi) AS east,
       least(last_yi, yi) AS south, greatest(last_yi, yi) AS north
FROM ring_steps JOIN ring_structure_check USING (feature_id, poly_no, ring_no)
WHERE sound AND (xi != last_xi OR yi != last_yi)
WINDOW ring AS (PARTITION BY feature_id, poly_no, ring_no)
