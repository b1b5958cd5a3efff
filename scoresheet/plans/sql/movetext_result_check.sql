WITH closings AS (
    SELECT game_id,
           regexp_extract_all(regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g'), '[^[:space:]]+')[-1] AS closing_token
    FROM game_moves
)
SELECT closings.game_id, closing_token, result AS header_result,
       CASE WHEN games.game_id IS NULL THEN 'no_game'
            WHEN closing_token IS NULL THEN 'no_text'
            WHEN closing_token NOT IN ('1-0', '0-1', '1/2-1/2', '*') THEN 'no_result'
            WHEN result IS DISTINCT FROM closing_token THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM closings LEFT JOIN games ON closings.game_id = games.game_id
