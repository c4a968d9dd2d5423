SELECT r.release_id, coalesce(n_candidates, 0) AS n_candidates, sheet_path, modified_at,
       CASE WHEN sheet_path IS NOT NULL THEN (
         SELECT count(*) FROM sheet_rows s
         WHERE s.release_id = r.release_id AND s.sheet_path = c.sheet_path
       ) END AS n_rows
FROM releases r LEFT JOIN candidate_sheets c ON c.release_id = r.release_id AND age_rank = n_candidates
