SELECT DISTINCT delivery_id, received_at, game_id, result,
       CASE WHEN started_at IS NULL THEN 'undated'
            WHEN received_at < started_at THEN 'early'
            WHEN epoch_us(received_at) - epoch_us(started_at) > 86400000000 THEN 'late'
            ELSE 'on_time' END AS timeliness
FROM game_feed
