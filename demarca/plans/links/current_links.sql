SELECT *
FROM (SELECT release_id, unnest([license_source, data_link]) AS url FROM current_cells)
WHERE url IS NOT NULL
