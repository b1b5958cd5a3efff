-- Every game header with the values of its tags, read line by line.
WITH lines AS (
    SELECT block_id, unnest(string_split(block_text, chr(10))) AS line,
           generate_subscripts(string_split(block_text, chr(10)), 1) AS place
    FROM pgn_blocks
    WHERE starts_with(block_text, '[Event ')
), quoted AS (
    SELECT *, split_part(line, '"', 2) AS val,
           CASE WHEN regexp_full_match(val, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                THEN TRY_CAST(val AS INTEGER) END AS num
    FROM lines
    WHERE contains(line, '"')
), tags AS (
    SELECT block_id,
           arg_max(num, place) FILTER (starts_with(line, '[WhiteElo ') AND num IS NOT NULL) AS white_elo,
           arg_max(num, place) FILTER (starts_with(line, '[BlackElo ') AND num IS NOT NULL) AS black_elo,
           arg_max(val, place) FILTER (starts_with(line, '[Result ')) AS result,
           arg_max(val, place) FILTER (starts_with(line, '[TimeControl ')) AS time_control,
           arg_max(val, place) FILTER (starts_with(line, '[Opening ')) AS opening,
           arg_max(val, place) FILTER (starts_with(line, '[Site ')) AS site
    FROM quoted
    GROUP BY block_id
)
SELECT * FROM pgn_blocks LEFT JOIN tags USING (block_id) WHERE starts_with(block_text, '[Event ')
