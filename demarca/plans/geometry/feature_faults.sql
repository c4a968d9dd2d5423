WITH collapsed_lines AS (
  SELECT feature_id
  FROM stored_rings LEFT JOIN feature_vertices USING (feature_id, poly_no, ring_no)
  WHERE geom_type IN ('LineString', 'MultiLineString')
  GROUP BY feature_id, poly_no, ring_no
  HAVING count(DISTINCT (xi, yi)) < 2
), faults AS (
  SELECT feature_id, file_path, unit_name,
         CASE
           WHEN coords IS NULL THEN 'no_shape'
           WHEN regexp_full_match(geom_type, '(Multi)?(Point|LineString|Polygon)') IS NOT TRUE
             THEN 'unknown_type'
           WHEN feature_id IN (SELECT feature_id FROM feature_vertices WHERE x IS NULL)
             THEN 'bad_point'
           WHEN feature_id IN (SELECT feature_id FROM collapsed_lines)
             THEN 'collapsed_line'
           WHEN geom_type LIKE '%Polygon' AND len(coords) > coalesce(n_sound, 0)
             THEN 'unsound_ring'
           WHEN feature_id IN (SELECT feature_id FROM ring_self_intersections WHERE NOT simple)
             THEN 'ring_meets_itself'
           WHEN feature_id IN (SELECT feature_id FROM ring_pair_contacts WHERE NOT allowed)
             THEN 'rings_cross'
           WHEN feature_id IN (SELECT feature_id FROM interior_connectivity WHERE split)
             THEN 'interior_split'
           WHEN feature_id IN (SELECT feature_id FROM hole_containment WHERE NOT contained)
             THEN 'hole_misplaced'
           WHEN feature_id IN (SELECT feature_id FROM overlapping_polygons)
             THEN 'polygons_overlap'
         END AS fault
  FROM boundary_features
  LEFT JOIN (SELECT feature_id, count(*) AS n_sound FROM sound_polygons GROUP BY ALL)
    USING (feature_id)
)
SELECT *,
       CASE WHEN fault IN ('no_shape', 'unknown_type') THEN 'unreadable'
            WHEN fault IN ('bad_point', 'collapsed_line', 'unsound_ring') THEN 'fatal'
            ELSE 'repairable' END AS verdict
FROM faults
WHERE fault IS NOT NULL
