SELECT time_category, count(*) AS total_games,
       (20000 * count(*) FILTER (result = '1-0') + count(*)) // (2 * count(*)) / 100 AS white_win_pct,
       (20000 * count(*) FILTER (result = '1/2-1/2') + count(*)) // (2 * count(*)) / 100 AS draw_pct
FROM {{header_games}}
GROUP BY time_category
