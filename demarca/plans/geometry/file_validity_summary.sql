SELECT file_path,
       count(*) AS n_features,
       count(*) FILTER (verdict = 'valid') AS n_valid,
       count(*) FILTER (verdict = 'repairable') AS n_repairable,
       count(*) FILTER (verdict = 'fatal') AS n_fatal,
       count(*) FILTER (verdict = 'unreadable') AS n_unreadable,
       stop_id,
       max(verdict) FILTER (feature_id = stop_id) AS stop_verdict,
       min(feature_id) FILTER (verdict = 'repairable') AS first_repairable_id,
       count(*) FILTER (feature_id > stop_id AND verdict != 'valid') AS n_hidden
FROM (
  SELECT *,
         min(feature_id) FILTER (verdict IN ('fatal', 'unreadable')) OVER (PARTITION BY file_path)
           AS stop_id
  FROM feature_validity
)
GROUP BY ALL
