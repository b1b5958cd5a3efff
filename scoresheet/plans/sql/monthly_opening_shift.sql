WITH counts AS (
    SELECT date_trunc('month', {{game_date}})::DATE AS month_start, opening, count(*) AS games
    FROM games
    WHERE started_at IS NOT NULL AND opening IS NOT NULL
    GROUP BY month_start, opening
), ranked AS (
    SELECT *, games / sum(games) OVER (PARTITION BY month_start) AS share,
           rank() OVER (PARTITION BY month_start ORDER BY games DESC)::INTEGER AS popularity_rank
    FROM counts
)
SELECT this.*, earlier.share AS previous_share, earlier.popularity_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON this.opening = earlier.opening AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
