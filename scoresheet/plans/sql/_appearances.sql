-- Each named side of each game that has not one player on both sides.
SELECT * FROM (
    SELECT *, white_player AS player, black_player AS opponent, true AS is_white, white_elo AS elo,
           white_rating_diff AS rating_diff, {{white_score}} AS score
    FROM games
    UNION ALL
    SELECT *, black_player, white_player, false, black_elo, black_rating_diff, 1 - {{white_score}}
    FROM games
)
WHERE player IS NOT NULL AND player IS DISTINCT FROM opponent
