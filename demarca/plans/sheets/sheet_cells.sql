-- All sheet rows with blank cells as nulls, and where each row's archive should lie.
SELECT *, release_id || '/' || replace(boundary_level, ' ', '') || '/' || file_name AS expected_path
FROM (
  SELECT row_id, release_id, sheet_path,
         list_filter([COLUMNS(* EXCLUDE (row_id, release_id, sheet_path))], lambda cell: cell NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))[1]
  FROM sheet_rows
)
