SELECT * FROM rule_flags SEMI JOIN sheet_pick USING (release_id, sheet_path)
