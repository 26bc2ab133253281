SELECT object_path, e.*, date FROM ${placed_lines} WHERE regexp_matches(line_text, '\S')
