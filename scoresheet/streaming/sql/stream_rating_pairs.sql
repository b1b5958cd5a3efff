WITH tagged AS (
    SELECT archive_id, line_pos,
           regexp_extract(raw_pgn_line, '^\x{FEFF}*[[:space:]]*\[(Event|Result|WhiteElo|BlackElo) "', 1) AS tag,
           regexp_extract(raw_pgn_line, '(?s)"(.*)"', 1) AS val
    FROM pgn_lines
)
SELECT * FROM {{rating_pairs}} WHERE {{finished}}
