SELECT row_id, release_id, file_name,
       CASE WHEN NOT regexp_full_match(file_name, '[A-Z]{3}_ADM[0-9]\.[zZ][iI][pP]') THEN 'bad_form'
            WHEN boundary_level IS NULL THEN 'no_level'
            WHEN replace(boundary_level, ' ', '') != file_name[5:8] THEN 'level_differs'
       END AS problem,
       length(file_name) = 12 AS passes_length
FROM sheet_cells
WHERE file_name IS NOT NULL AND problem IS NOT NULL
