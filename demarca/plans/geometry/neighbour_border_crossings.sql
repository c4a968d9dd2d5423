SELECT feature_id AS feature_a, other_id AS feature_b, file_path, count(*) AS n_crossings
FROM segment_contacts
WHERE feature_id < other_id AND crosses
GROUP BY ALL
