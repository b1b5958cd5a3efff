SELECT game_id, white_elo, black_elo, result, time_control, opening,
       white_elo // 100 * 100 AS elo_bracket, {{base_seconds}} AS base_seconds,
       {{time_category}} AS time_category, (result = '1-0')::INTEGER AS white_win,
       (result = '0-1')::INTEGER AS black_win, (result = '1/2-1/2')::INTEGER AS draw
FROM games
WHERE white_elo IS NOT NULL AND {{finished}}
