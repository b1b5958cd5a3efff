SELECT archive_id, row_number() OVER (PARTITION BY archive_id ORDER BY line_pos) AS line_number, raw_pgn_line
FROM pgn_lines
QUALIFY line_number <= 30
