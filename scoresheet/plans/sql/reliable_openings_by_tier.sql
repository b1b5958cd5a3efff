WITH bounds AS (
    SELECT tier_label, opening, count(*) AS n, count(*) FILTER (result = '1-0') AS w, 1.96::DOUBLE AS z,
           (w + z * z / 2 - z * sqrt(w * (n - w) / n + z * z / 4)) / (n + z * z) AS bound
    FROM games JOIN skill_tiers ON tier_min <= white_elo AND white_elo < tier_max
    WHERE {{finished}} AND opening IS NOT NULL
    GROUP BY tier_label, opening
    HAVING w > 0
)
SELECT tier_label,
       row_number() OVER (PARTITION BY tier_label ORDER BY bound DESC, n DESC, opening)::INTEGER AS rank,
       opening, n AS games_played, w AS white_wins, bound AS win_lower_bound
FROM bounds
QUALIFY rank <= 5
