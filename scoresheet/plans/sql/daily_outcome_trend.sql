WITH days AS (
    SELECT {{time_category}} AS time_category, {{game_date}} AS game_date, count(*) AS games,
           count(*) FILTER (result = '1-0') AS white_wins
    FROM games
    WHERE {{finished}} AND started_at IS NOT NULL
    GROUP BY time_category, game_date
)
SELECT today.*, sum(recent.games)::BIGINT AS games_7d,
       (20000 * sum(recent.white_wins) // sum(recent.games) + 1) // 2 / 100 AS white_win_pct_7d
FROM days AS today
JOIN days AS recent
  ON today.time_category = recent.time_category AND today.game_date - recent.game_date BETWEEN 0 AND 6
GROUP BY ALL
