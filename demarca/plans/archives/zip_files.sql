SELECT * FROM release_files WHERE NOT is_dir AND regexp_matches(file_path, '\.[zZ][iI][pP]$')
