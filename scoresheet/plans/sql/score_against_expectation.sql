WITH scored AS (
    SELECT *, {{white_score}} AS actual, 1 / (1 + pow(10, (black_elo::BIGINT - white_elo) / 400)) AS expected
    FROM games
    WHERE {{finished}} AND white_elo IS NOT NULL AND black_elo IS NOT NULL
)
SELECT white_elo // 100 * 100 AS elo_bracket, count(*) AS games, avg(actual) AS actual_score,
       avg(expected) AS expected_score, avg(pow(actual - expected, 2)) AS squared_error,
       avg(black_elo) AS mean_opponent_elo
FROM scored
GROUP BY elo_bracket
