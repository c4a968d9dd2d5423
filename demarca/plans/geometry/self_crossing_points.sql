SELECT feature_id, poly_a AS poly_no, ring_a AS ring_no, segment_a, segment_b, file_path,
       (x1 + (x2 - x1) * (a1 / (a1 - a2))) / 1e6 AS x,
       (y1 + (y2 - y1) * (a1 / (a1 - a2))) / 1e6 AS y
FROM segment_contacts
WHERE same_ring AND segment_a < segment_b AND crosses
