WITH latest AS {{latest_deliveries}}, same AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM latest INTERSECT SELECT * FROM games
)
SELECT * EXCLUDE (delivery_id, received_at), delivery_id AS last_delivery_id,
       CASE WHEN game_id IN (SELECT game_id FROM same) THEN 'unchanged'
            WHEN game_id IN (SELECT game_id FROM games) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM latest
UNION ALL
SELECT *, NULL, 'unchanged' FROM games ANTI JOIN latest USING (game_id)
