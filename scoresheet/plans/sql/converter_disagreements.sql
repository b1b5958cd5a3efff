WITH numbered AS (
    SELECT *, count(*) FILTER (starts_with(raw_pgn_line, '[Event '))
                  OVER (PARTITION BY archive_id ORDER BY line_pos) AS game_number
    FROM pgn_lines
), divided AS (
    SELECT *, bool_or(raw_pgn_line = '') OVER (PARTITION BY archive_id, game_number ORDER BY line_pos) AS in_moves
    FROM numbered
    WHERE game_number > 0
), records AS (
    SELECT archive_id,
           string_agg(raw_pgn_line, chr(10) ORDER BY line_pos) FILTER (NOT in_moves) AS header,
           coalesce(string_agg(raw_pgn_line, ' ' ORDER BY line_pos) FILTER (in_moves), '') AS moves
    FROM divided
    GROUP BY archive_id, game_number
), signed AS (
    SELECT archive_id,
           regexp_extract(header, '(?s).*\[Event[[:space:]]+"([^"]*)"\]', 1) AS event,
           regexp_extract(header, '(?s).*\[Site[[:space:]]+"([^"]*)"\]', 1) AS site,
           regexp_extract(header, '(?s).*\[Date[[:space:]]+"([^"]*)"\]', 1) AS date,
           regexp_extract(header, '(?s).*\[White[[:space:]]+"([^"]*)"\]', 1) AS white,
           regexp_extract(header, '(?s).*\[Black[[:space:]]+"([^"]*)"\]', 1) AS black,
           regexp_extract(header, '(?s).*\[Result[[:space:]]+"([^"]*)"\]', 1) AS result,
           regexp_replace(moves, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS moves,
           1 AS sign
    FROM records
    UNION ALL
    SELECT * EXCLUDE (game_number), -1 FROM {{convert_archives_by_line}}
)
SELECT archive_id, event, site, date, white, black, result, moves,
       CASE WHEN sum(sign) > 0 THEN 'record' ELSE 'line' END AS side, abs(sum(sign))::BIGINT AS surplus
FROM signed
GROUP BY archive_id, event, site, date, white, black, result, moves
HAVING sum(sign) <> 0
