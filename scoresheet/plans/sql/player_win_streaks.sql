WITH ordered AS (
    SELECT player, game_id, score = 1 AS won, count(*) OVER (PARTITION BY player) AS games,
           row_number() OVER (PARTITION BY player ORDER BY started_at, game_id) AS place,
           row_number() OVER (PARTITION BY player, score = 1 ORDER BY started_at, game_id) AS place_among_alike
    FROM {{appearances}}
    WHERE {{finished}} AND started_at IS NOT NULL
), streaks AS (
    SELECT player, count(*) AS wins, arg_min(game_id, place) AS opener, max(place) AS last_place
    FROM ordered
    WHERE won
    GROUP BY player, place - place_among_alike
)
SELECT player, games, coalesce(max(wins), 0) AS longest_streak,
       first(opener ORDER BY wins DESC, last_place) AS first_game_id,
       coalesce(max(wins) FILTER (last_place = games), 0) AS current_streak
FROM (SELECT DISTINCT player, games FROM ordered) LEFT JOIN streaks USING (player)
GROUP BY player, games
