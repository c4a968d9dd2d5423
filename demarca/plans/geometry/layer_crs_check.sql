SELECT file_path,
       count(*) AS n_features,
       first_crs AS crs,
       CASE WHEN first_crs IS NULL THEN 'missing'
            WHEN first_crs = 'epsg:4326' THEN 'ok'
            ELSE 'wrong' END AS state,
       count(*) FILTER (f.crs IS DISTINCT FROM first_crs) AS n_other
FROM (
  SELECT file_path, crs, first(crs) OVER (PARTITION BY file_path ORDER BY feature_id) AS first_crs
  FROM boundary_features
) f
GROUP BY file_path, first_crs
