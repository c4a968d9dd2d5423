SELECT l.release_id, logged_at, row_id, c.file_name, license, notes, '|' AS break_column,
       coalesce(array_to_string(list_sort(list_distinct([
         trim(piece, ' ') FOR piece IN split(error_text || '|' || warning_text, '|')
         IF length(trim(piece, ' ')) > 10
       ])), ' | '), '') AS messages
FROM past_logs l
JOIN current_cells c ON c.release_id = l.release_id AND c.file_name IS NOT DISTINCT FROM l.file_name
