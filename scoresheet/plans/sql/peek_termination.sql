SELECT archive_id, row_number() OVER (PARTITION BY archive_id ORDER BY line_pos)::INTEGER AS occurrence,
       split_part(raw_pgn_line, '"', 2) AS tag_value
FROM pgn_lines
WHERE starts_with(raw_pgn_line, '[Termination ')
QUALIFY occurrence <= 20
