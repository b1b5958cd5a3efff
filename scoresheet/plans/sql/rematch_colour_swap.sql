WITH linked AS (
    SELECT *, lag(white_player) OVER pair AS first_white, lag(started_at) OVER pair AS first_start,
           lag(result) OVER pair AS first_result
    FROM games
    WHERE {{finished}} AND started_at IS NOT NULL AND white_player <> black_player
    WINDOW pair AS (
        PARTITION BY least(white_player, black_player), greatest(white_player, black_player)
        ORDER BY started_at, game_id
    )
)
SELECT {{time_category}} AS time_category, first_result, result AS second_result, count(*) AS rematches
FROM linked
WHERE first_white = black_player AND epoch_us(started_at) - epoch_us(first_start) <= 1800000000
GROUP BY ALL
