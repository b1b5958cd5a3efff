WITH members AS (
    SELECT game_id, opening,
           to_timestamp((floor(epoch(started_at) / 86400) - unnest(range(7))) * 86400) AS window_start
    FROM game_feed
    WHERE started_at IS NOT NULL AND opening IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT game_id) DESC, opening)::INTEGER AS rank,
       opening, count(DISTINCT game_id) AS games
FROM members
GROUP BY window_start, opening
QUALIFY rank <= 3
