SELECT feature_id, poly_no, ring_no,
       sum(x1 * y2 - x2 * y1)::DECIMAL(38, 0) AS area2,
       CASE WHEN area2 > 0 THEN 'ccw' WHEN area2 < 0 THEN 'cw' ELSE 'zero' END AS winding
FROM sound_segments
GROUP BY feature_id, poly_no, ring_no
