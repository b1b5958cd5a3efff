WITH both_states AS (
    SELECT white_elo, result, false AS now FROM games
    UNION ALL
    SELECT white_elo, result, true FROM {{upsert_game_deliveries}}
)
SELECT white_elo // 100 * 100 AS elo_bracket, count(*) FILTER (NOT now) AS games_before,
       count(*) FILTER (now AND result = '1-0') AS white_wins,
       count(*) FILTER (now AND result = '0-1') AS black_wins,
       count(*) FILTER (now AND result = '1/2-1/2') AS draws,
       count(*) FILTER (now) AS total_games
FROM both_states
WHERE white_elo IS NOT NULL AND {{finished}}
GROUP BY elo_bracket
