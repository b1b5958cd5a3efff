SELECT time_control, count(*) AS total_games,
       count(*) FILTER (termination = 'Normal') AS normal,
       count(*) FILTER (termination = 'Time forfeit') AS time_forfeit,
       count(*) FILTER (termination = 'Abandoned') AS abandoned,
       count(*) FILTER (coalesce(termination, '') NOT IN ('Normal', 'Time forfeit', 'Abandoned')) AS other_ending,
       count(*) FILTER (termination = 'Time forfeit' AND result = '0-1') AS white_lost_on_time,
       count(*) FILTER (termination = 'Time forfeit' AND result = '1-0') AS black_lost_on_time
FROM games
WHERE {{finished}}
GROUP BY time_control
