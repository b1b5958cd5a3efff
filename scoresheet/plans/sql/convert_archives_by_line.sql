-- Games that start at each tag line after a move line.
WITH filled AS (
    SELECT archive_id, line_pos, regexp_replace(raw_pgn_line, '[[:space:]]+$', '') AS line,
           starts_with(line, '[') AS is_tag
    FROM pgn_lines
    WHERE line <> ''
), linked AS (
    SELECT *, lag(is_tag) OVER (PARTITION BY archive_id ORDER BY line_pos) AS after_tag FROM filled
), numbered AS (
    SELECT *, count(*) FILTER (after_tag IS NULL OR (is_tag AND NOT after_tag))
                  OVER (PARTITION BY archive_id ORDER BY line_pos) AS game_number
    FROM linked
), assembled AS (
    SELECT archive_id, game_number,
           coalesce(arg_max(line[9:-3], line_pos) FILTER (starts_with(line, '[Event "')), '') AS event,
           coalesce(arg_max(line[8:-3], line_pos) FILTER (starts_with(line, '[Site "')), '') AS site,
           coalesce(arg_max(line[8:-3], line_pos) FILTER (starts_with(line, '[Date "')), '') AS date,
           coalesce(arg_max(line[9:-3], line_pos) FILTER (starts_with(line, '[White "')), '') AS white,
           coalesce(arg_max(line[9:-3], line_pos) FILTER (starts_with(line, '[Black "')), '') AS black,
           coalesce(arg_max(line[10:-3], line_pos) FILTER (starts_with(line, '[Result "')), '') AS result,
           coalesce(string_agg(line, ' ' ORDER BY line_pos) FILTER (NOT is_tag), '') AS moves
    FROM numbered
    GROUP BY archive_id, game_number
)
SELECT * FROM assembled
QUALIFY concat(event, site, date, white, black, result, moves) <> ''
     OR game_number < max(game_number) OVER (PARTITION BY archive_id)
