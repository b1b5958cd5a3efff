SELECT report, row_position::INTEGER AS row_position, elo_bracket, tier_label, time_category, opening,
       total_games, white_win_pct, black_win_pct, draw_pct
FROM (
    SELECT 'outcomes_by_elo' AS report, row_number() OVER (ORDER BY elo_bracket) AS row_position, *
    FROM {{outcomes_by_elo}}
    UNION ALL BY NAME
    SELECT 'outcomes_with_tier' AS report, row_number() OVER (ORDER BY elo_bracket) AS row_position, *
    FROM {{outcomes_with_tier}}
    UNION ALL BY NAME
    SELECT 'top_openings' AS report, row_number() OVER (ORDER BY time_category, rank) AS row_position,
           games_played AS total_games, *
    FROM {{top_openings}}
    UNION ALL BY NAME
    SELECT 'outcomes_by_time_category' AS report,
           row_number() OVER (ORDER BY total_games DESC, time_category) AS row_position, *
    FROM {{outcomes_by_time_category}}
)
