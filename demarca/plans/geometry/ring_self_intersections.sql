WITH pairs AS (
  SELECT feature_id, poly_a AS poly_no, ring_a AS ring_no, runs_along,
         segment_b - segment_a IN (1, n_segments - 1) AS neighbours
  FROM segment_contacts
  WHERE same_ring AND segment_a < segment_b
)
SELECT feature_id, poly_no, ring_no, n_segments,
       count(*) FILTER (NOT neighbours) AS n_pairs,
       count(*) FILTER (neighbours AND runs_along) AS n_spikes,
       n_pairs + n_spikes = 0 AS simple
FROM (SELECT * FROM sound_segments WHERE segment = 0)
LEFT JOIN pairs USING (feature_id, poly_no, ring_no)
GROUP BY feature_id, poly_no, ring_no, n_segments
