@staged_lines
