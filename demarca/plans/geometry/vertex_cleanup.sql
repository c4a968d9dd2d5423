WITH mendable AS (
  SELECT feature_id, poly_no, ring_no, closed
  FROM ring_structure_check
  WHERE n_bad = 0 AND n_distinct > 2
  QUALIFY min(ring_no) OVER (PARTITION BY feature_id, poly_no) = 0
), kept AS (
  SELECT feature_id, poly_no, ring_no, xi, yi,
         unnest(CASE WHEN point_no = 0 AND NOT closed THEN [0, 2147483647] ELSE [point_no] END) AS place
  FROM ring_steps JOIN mendable USING (feature_id, poly_no, ring_no)
  WHERE point_no = 0 OR xi != last_xi OR yi != last_yi
), numbered AS (
  SELECT *, row_number() OVER ring - 1 AS number,
         xi::HUGEINT * lead(yi) OVER ring - yi::HUGEINT * lead(xi) OVER ring AS term
  FROM kept
  WINDOW ring AS (PARTITION BY feature_id, poly_no, ring_no ORDER BY place)
)
SELECT feature_id, poly_no, ring_no,
       CASE WHEN sign(sum(term) OVER ring) = IF(ring_no = 0, -1, 1)
            THEN max(number) OVER ring - number ELSE number END::INT AS point_no,
       xi, yi
FROM numbered
WINDOW ring AS (PARTITION BY feature_id, poly_no, ring_no)
