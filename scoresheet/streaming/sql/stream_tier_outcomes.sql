SELECT tier_label,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS total_games
FROM {{latest_deliveries}}
LEFT JOIN skill_tiers ON tier_min <= white_elo AND white_elo < tier_max
WHERE white_elo IS NOT NULL AND {{finished}}
GROUP BY tier_label
