WITH RECURSIVE played AS (
    SELECT player, opponent, is_white FROM {{appearances}} WHERE {{finished}} AND opponent IS NOT NULL
), reached AS (
    -- Only a name that is smaller than those of all its opponents can name a pool.
    SELECT player, player AS origin FROM played GROUP BY player HAVING player < min(opponent)
    UNION
    SELECT opponent, origin FROM reached JOIN played USING (player)
), members AS (
    SELECT player, min(origin) AS pool FROM reached GROUP BY player
), pools AS (
    SELECT pool, count(DISTINCT player) AS pool_players, count(*) FILTER (is_white) AS pool_games
    FROM members JOIN played USING (player)
    GROUP BY pool
)
SELECT player, pool, pool_players, pool_games FROM members JOIN pools USING (pool)
