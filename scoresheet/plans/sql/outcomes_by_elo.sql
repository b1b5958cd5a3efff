SELECT *,
       (20000 * white_wins + total_games) // (2 * total_games) / 100 AS white_win_pct,
       (20000 * black_wins + total_games) // (2 * total_games) / 100 AS black_win_pct,
       (20000 * draws + total_games) // (2 * total_games) / 100 AS draw_pct
FROM {{bracket_outcomes}}
WHERE total_games > 1000
