SELECT CASE WHEN grouping(t.tier_label) = 1 THEN 'All' ELSE t.tier_label END AS tier_label,
       coalesce(f.time_category, 'All') AS time_category,
       sum(white_win)::BIGINT AS white_wins, sum(black_win)::BIGINT AS black_wins,
       sum(draw)::BIGINT AS draws, count(*) AS total_games,
       (20000 * white_wins + total_games) // (2 * total_games) / 100 AS white_win_pct
FROM {{game_features}} AS f
LEFT JOIN skill_tiers AS t ON tier_min <= white_elo AND white_elo < tier_max
GROUP BY CUBE (t.tier_label, f.time_category)
HAVING count(*) > 0
