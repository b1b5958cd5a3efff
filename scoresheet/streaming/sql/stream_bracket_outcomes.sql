SELECT *, total_games > 1000 AS reportable FROM {{bracket_outcomes}}
