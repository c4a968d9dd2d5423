SELECT * FROM sheet_cells SEMI JOIN sheet_pick USING (release_id, sheet_path)
