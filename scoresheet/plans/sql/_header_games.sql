-- The headers that the reports count.
SELECT *, white_elo // 100 * 100 AS elo_bracket, {{time_category}} AS time_category
FROM {{headers}}
WHERE white_elo IS NOT NULL AND {{finished}}
