-- Each named side of each dated delivery that has not one player on both sides.
SELECT * FROM (
    SELECT *, white_player AS player, white_elo AS elo, white_rating_diff AS rating_diff FROM game_feed
    UNION ALL
    SELECT *, black_player, black_elo, black_rating_diff FROM game_feed
)
WHERE player IS NOT NULL AND white_player IS DISTINCT FROM black_player AND started_at IS NOT NULL
