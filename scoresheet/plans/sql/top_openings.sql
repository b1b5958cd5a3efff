WITH counts AS (
    SELECT time_category, opening, count(*) AS games_played,
           count(*) FILTER (result = '1-0') AS white_wins,
           (20000 * white_wins + games_played) // (2 * games_played) / 100 AS white_win_pct
    FROM {{header_games}}
    WHERE opening IS NOT NULL
    GROUP BY time_category, opening
    HAVING games_played > 500
)
SELECT *, row_number() OVER (
    PARTITION BY time_category ORDER BY white_win_pct DESC, games_played DESC, opening
)::INTEGER AS rank
FROM counts
QUALIFY rank <= 3
