WITH lengths AS (
    SELECT game_id, max(ply) AS plies, ends_with(arg_max(move, ply), '#') AS mated FROM {{move_table}} GROUP BY game_id
)
SELECT tier_label, result, count(*) AS games, avg(plies) AS mean_plies, median(plies)::DOUBLE AS median_plies,
       max(plies) AS max_plies, count(*) FILTER (mated) AS checkmates
FROM lengths JOIN games USING (game_id) JOIN skill_tiers ON tier_min <= white_elo AND white_elo < tier_max
WHERE {{finished}}
GROUP BY tier_label, result
