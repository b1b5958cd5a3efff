SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS reports
FROM (SELECT DISTINCT game_id, started_at, result FROM game_feed)
WHERE started_at IS NOT NULL AND {{finished}}
GROUP BY hour_start
