WITH lows AS (
    SELECT game_id, min(clock_seconds) FILTER (side = 'white') AS white_low,
           min(clock_seconds) FILTER (side = 'black') AS black_low
    FROM {{ply_clocks}}
    GROUP BY game_id
)
SELECT time_control, white_low < {{base_seconds}} / 10 AS white_in_trouble,
       black_low < {{base_seconds}} / 10 AS black_in_trouble,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS total_games,
       count(*) FILTER (termination = 'Time forfeit') AS time_forfeits
FROM lows JOIN games USING (game_id)
WHERE {{finished}} AND regexp_full_match(time_control, '[0-9]{1,6}\+[0-9]{1,6}')
  AND white_low IS NOT NULL AND black_low IS NOT NULL
GROUP BY ALL
