SELECT elo_bracket, tier_label, white_win_pct, black_win_pct, draw_pct, total_games
FROM {{outcomes_by_elo}}
LEFT JOIN skill_tiers ON tier_min <= elo_bracket AND elo_bracket < tier_max
