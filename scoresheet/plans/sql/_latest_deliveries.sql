SELECT * FROM game_feed
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC, delivery_id DESC) = 1
