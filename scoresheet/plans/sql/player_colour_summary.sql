WITH played AS (
    SELECT * FROM {{appearances}} WHERE {{finished}}
), usual AS (
    SELECT player, opening AS usual_opening
    FROM played
    WHERE is_white AND opening IS NOT NULL
    GROUP BY player, opening
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, opening) = 1
)
SELECT player, count(*) FILTER (is_white) AS white_games, avg(score) FILTER (is_white) AS white_score,
       count(*) FILTER (NOT is_white) AS black_games, avg(score) FILTER (NOT is_white) AS black_score,
       count(DISTINCT opponent) AS opponents, usual_opening
FROM played LEFT JOIN usual USING (player)
GROUP BY player, usual_opening
