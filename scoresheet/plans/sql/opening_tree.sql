WITH lines AS (
    SELECT game_id, ply AS depth, string_agg(move, ' ') OVER so_far AS move_line, lead(move) OVER so_far AS next_ply
    FROM {{move_table}}
    WHERE ply <= 11
    WINDOW so_far AS (PARTITION BY game_id ORDER BY ply)
)
SELECT move_line, depth,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS total_games,
       count(DISTINCT next_ply) AS continuations
FROM lines JOIN games USING (game_id)
WHERE {{finished}} AND depth <= 10
GROUP BY move_line, depth
HAVING count(*) >= 5
