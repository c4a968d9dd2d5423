SELECT row_id, release_id, sheet_path, file_name, least(n_candidates, 2)::INT AS load_no
FROM sheet_rows JOIN sheet_pick USING (release_id, sheet_path)
