WITH paused AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at))
                  OVER (PARTITION BY player ORDER BY started_at, game_id) AS pause
    FROM (SELECT DISTINCT player, game_id, started_at FROM {{feed_appearances}})
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
                  OVER (PARTITION BY player ORDER BY started_at, game_id) AS session_number
    FROM paused
)
SELECT player, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS games
FROM numbered
GROUP BY player, session_number
