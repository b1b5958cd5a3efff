-- Every ply of every movetext, with the first clock and evaluation among its comments.
WITH listed AS (
    SELECT game_id, regexp_extract_all(movetext, '\{[^}]*\}?|[^{[:space:]]+') AS tokens FROM game_moves
), tokens AS (
    SELECT game_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM listed
), numbered AS (
    SELECT *,
           count(*) FILTER (regexp_matches(token, '^[A-Za-z]'))
               OVER (PARTITION BY game_id ORDER BY place)::INTEGER AS ply,
           regexp_extract(token, '\[%clk[[:space:]]+([0-9]+):([0-9]{2}):([0-9]{2})\]', ['h', 'm', 's']) AS clk,
           regexp_extract(token, '\[%eval[[:space:]]+([+-]?[0-9]+(\.[0-9]+)?)\]', 1) AS pawns
    FROM tokens
)
SELECT game_id, ply, CASE WHEN ply % 2 = 1 THEN 'white' ELSE 'black' END AS side,
       rtrim(arg_min(token, place), '!?') AS move,
       arg_min(TRY_CAST(clk.h AS INTEGER) * 3600 + TRY_CAST(clk.m AS INTEGER) * 60 + TRY_CAST(clk.s AS INTEGER), place)
           FILTER (starts_with(token, '{') AND clk.h <> '') AS clock_seconds,
       arg_min(TRY_CAST(pawns AS DOUBLE), place) FILTER (starts_with(token, '{') AND pawns <> '') AS eval_pawns
FROM numbered
WHERE ply > 0
GROUP BY game_id, ply
