WITH levels AS (
    SELECT CASE grouping(family, opening) WHEN 0 THEN 'opening' WHEN 1 THEN 'family' ELSE 'total' END AS grain,
           family, opening,
           count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '0-1') AS black_wins,
           count(*) FILTER (result = '1/2-1/2') AS draws, count(*) AS total_games
    FROM (SELECT *, trim(split_part(opening, ':', 1), ' ') AS family FROM games)
    WHERE {{finished}} AND opening IS NOT NULL
    GROUP BY ROLLUP (family, opening)
    HAVING count(*) > 0
)
SELECT child.*, child.total_games / parent.total_games AS parent_share
FROM levels AS child
LEFT JOIN levels AS parent
       ON (child.grain = 'opening' AND parent.grain = 'family' AND child.family = parent.family)
       OR (child.grain = 'family' AND parent.grain = 'total')
