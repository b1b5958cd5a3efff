WITH raw AS (
    SELECT archive_id, count(*) FILTER (starts_with(line, '[Event ')) AS raw_games
    FROM (SELECT archive_id, unnest(string_split(block_text, chr(10))) AS line FROM pgn_blocks)
    GROUP BY archive_id
)
SELECT archive_id, raw_games, raw_games - count(block_id) AS buried_games,
       count(block_id) FILTER (white_elo IS NULL OR result IS NULL) AS missing_fields,
       count(white_elo) FILTER (NOT {{finished}}) AS unfinished,
       count(white_elo) FILTER ({{finished}}) AS kept_games
FROM raw LEFT JOIN {{headers}} USING (archive_id)
GROUP BY archive_id, raw_games
