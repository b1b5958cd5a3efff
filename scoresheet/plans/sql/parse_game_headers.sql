SELECT block_id, white_elo, black_elo, result, time_control, opening
FROM {{headers}}
WHERE white_elo IS NOT NULL AND result IS NOT NULL
