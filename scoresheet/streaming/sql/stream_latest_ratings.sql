SELECT player, game_id, started_at, elo::BIGINT + coalesce(rating_diff, 0) AS current_elo
FROM {{feed_appearances}}
WHERE elo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player ORDER BY started_at DESC, game_id DESC, received_at DESC, delivery_id DESC
) = 1
