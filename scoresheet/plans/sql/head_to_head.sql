SELECT player AS player_a, opponent AS player_b, count(*) AS games, count(*) FILTER (score = 1) AS a_wins,
       count(*) FILTER (score = 0) AS b_wins, count(*) FILTER (score = 0.5) AS draws,
       count(*) FILTER (is_white) AS a_white_games, count(*) FILTER (result = '1-0') AS white_wins,
       max(started_at) AS last_played
FROM {{appearances}}
WHERE {{finished}} AND player < opponent
GROUP BY player, opponent
