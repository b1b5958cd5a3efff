WITH plies AS {{ply_clocks}}, timed AS (
    SELECT time_control, this.side, (this.ply - 1) // 20 * 10 + 1 AS from_move,
           greatest(
               earlier.clock_seconds + TRY_CAST(split_part(time_control, '+', 2) AS BIGINT) - this.clock_seconds, 0
           ) AS seconds
    FROM plies AS this
    JOIN plies AS earlier ON this.game_id = earlier.game_id AND this.ply = earlier.ply + 2
    JOIN games ON this.game_id = games.game_id
    WHERE regexp_full_match(time_control, '[0-9]{1,6}\+[0-9]{1,6}')
      AND this.clock_seconds IS NOT NULL AND earlier.clock_seconds IS NOT NULL
)
SELECT time_control, side, from_move, count(*) AS timed_plies, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM timed
GROUP BY time_control, side, from_move
