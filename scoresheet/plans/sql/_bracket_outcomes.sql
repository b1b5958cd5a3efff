SELECT elo_bracket,
       count(*) FILTER (result = '1-0') AS white_wins,
       count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) AS total_games
FROM {{header_games}}
GROUP BY elo_bracket
