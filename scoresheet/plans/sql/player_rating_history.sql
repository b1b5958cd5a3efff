SELECT player, {{game_date}} AS game_date, count(*) AS games,
       first(elo ORDER BY started_at, game_id) AS first_elo, last(elo ORDER BY started_at, game_id) AS last_elo,
       min(elo) AS low_elo, max(elo) AS high_elo, sum(coalesce(rating_diff, 0))::BIGINT AS rating_change,
       max(max(elo)) OVER (PARTITION BY player ORDER BY game_date) AS peak_so_far
FROM {{appearances}}
WHERE started_at IS NOT NULL AND elo IS NOT NULL
GROUP BY player, game_date
