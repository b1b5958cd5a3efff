-- Every ply of every movetext, with the first clock in the comments directly following it.
WITH listed AS (
    SELECT game_id, regexp_extract_all(movetext, '\{[^}]*\}?|[^{[:space:]]+') AS tokens FROM game_moves
), tokens AS (
    SELECT game_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM listed
), numbered AS (
    SELECT *,
           count(*) FILTER (regexp_matches(token, '^[A-Za-z]')) OVER so_far::INTEGER AS ply,
           arg_max(token, place) FILTER (NOT starts_with(token, '{')) OVER so_far AS follows,
           regexp_extract(token, '\[%clk[[:space:]]+([0-9]+):([0-9]{2}):([0-9]{2})\]', ['h', 'm', 's']) AS clk
    FROM tokens
    WINDOW so_far AS (PARTITION BY game_id ORDER BY place)
)
SELECT game_id, ply, CASE WHEN ply % 2 = 1 THEN 'white' ELSE 'black' END AS side,
       arg_min(TRY_CAST(clk.h AS INTEGER) * 3600 + TRY_CAST(clk.m AS INTEGER) * 60 + TRY_CAST(clk.s AS INTEGER), place)
           AS clock_seconds
FROM numbered
WHERE starts_with(token, '{') AND clk.h <> '' AND regexp_matches(follows, '^[A-Za-z]')
GROUP BY game_id, ply
