WITH features AS {{game_features}}, cells AS (
    SELECT 'elo_bracket' AS factor, elo_bracket::VARCHAR AS val, result, count(*) AS seen FROM features GROUP BY ALL
    UNION ALL
    SELECT 'time_category', time_category, result, count(*) FROM features GROUP BY ALL
), fitted AS (
    SELECT *, sum(seen) OVER (PARTITION BY factor, val) * sum(seen) OVER (PARTITION BY factor, result)
              / sum(seen) OVER (PARTITION BY factor) AS expected
    FROM cells
), tested AS (
    -- An empty cell adds its expected count, and all expected counts add up to the games.
    SELECT factor, sum(seen)::BIGINT AS games,
           sum(pow(seen - expected, 2) / expected) + sum(seen) - sum(expected) AS chi_square,
           count(DISTINCT val) AS r, count(DISTINCT result) AS c
    FROM fitted
    GROUP BY factor
)
SELECT factor, games, chi_square, (r - 1) * (c - 1) AS degrees_of_freedom,
       sqrt(chi_square / nullif(games * (least(r, c) - 1), 0)) AS cramers_v
FROM tested
