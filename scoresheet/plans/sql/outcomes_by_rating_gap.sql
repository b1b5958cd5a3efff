SELECT floor((white_elo::BIGINT - black_elo) / 50)::BIGINT * 50 AS gap_from,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS total_games,
       (white_wins + draws / 2) / total_games AS white_score
FROM games
WHERE {{finished}} AND white_elo IS NOT NULL AND black_elo IS NOT NULL
GROUP BY gap_from
