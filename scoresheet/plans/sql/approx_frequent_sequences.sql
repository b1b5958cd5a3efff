WITH runs AS (
    SELECT move || ' ' || lead(move, 1) OVER game || ' ' || lead(move, 2) OVER game AS move_sequence
    FROM {{move_table}}
    WINDOW game AS (PARTITION BY game_id ORDER BY ply)
)
SELECT move_sequence, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS all_occurrences
FROM runs
WHERE move_sequence IS NOT NULL
GROUP BY move_sequence
QUALIFY occurrences * 2000 >= all_occurrences
