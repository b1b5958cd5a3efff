WITH tagged AS (
    SELECT archive_id, line_pos, regexp_extract(raw_pgn_line, '^\[(Event|Result|WhiteElo|BlackElo) "', 1) AS tag,
           regexp_extract(raw_pgn_line, '(?s)"(.*)"', 1) AS val
    FROM pgn_lines
)
SELECT row_number() OVER (ORDER BY archive_id, line_pos) AS game_number, result, white_elo, black_elo, average_elo
FROM {{rating_pairs}}
WHERE result <> ''
QUALIFY game_number <= 1048575
