WITH counts AS (
    SELECT CASE WHEN contains(event_name, 'Bullet') THEN 'Bullet'
                WHEN contains(event_name, 'Blitz') THEN 'Blitz'
                WHEN contains(event_name, 'Rapid') THEN 'Rapid'
                WHEN contains(event_name, 'Classical') THEN 'Classical'
                ELSE 'Other' END AS event_label,
           {{time_category}} AS time_category, count(*) AS games
    FROM games
    GROUP BY event_label, time_category
)
SELECT *, (20000 * games // sum(games) OVER (PARTITION BY event_label) + 1) // 2 / 100 AS label_pct
FROM counts
