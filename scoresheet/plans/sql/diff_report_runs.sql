WITH base AS (
    SELECT * EXCLUDE (total_games) FROM {{bracket_outcomes}}
), other AS (
    SELECT elo_bracket,
           count(DISTINCT block_text) FILTER (result = '1-0') AS white_wins,
           count(DISTINCT block_text) FILTER (result = '0-1') AS black_wins,
           count(DISTINCT block_text) FILTER (result = '1/2-1/2') AS draws
    FROM {{header_games}}
    GROUP BY elo_bracket
)
SELECT 'distinct' AS run_name, 'base' AS side, * FROM (FROM base EXCEPT ALL FROM other)
UNION ALL
SELECT 'distinct', 'other', * FROM (FROM other EXCEPT ALL FROM base)
