SELECT feature_id, f.file_path, coalesce(verdict, 'valid') AS verdict
FROM boundary_features f LEFT JOIN feature_faults USING (feature_id)
