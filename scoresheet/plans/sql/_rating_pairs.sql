-- The remembered result and both ratings at each BlackElo line of the relation "tagged".
WITH remembered AS (
    SELECT *,
           last_value(CASE tag WHEN 'Event' THEN '' WHEN 'Result' THEN val END IGNORE NULLS) OVER so_far AS result,
           last_value(CASE tag WHEN 'Event' THEN '' WHEN 'WhiteElo' THEN val END IGNORE NULLS) OVER so_far AS white
    FROM tagged
    WINDOW so_far AS (PARTITION BY archive_id ORDER BY line_pos)
)
SELECT archive_id, line_pos, result, TRY_CAST(white AS INTEGER) AS white_elo,
       TRY_CAST(val AS INTEGER) AS black_elo, (white_elo::BIGINT + black_elo) / 2 AS average_elo
FROM remembered
WHERE tag = 'BlackElo' AND regexp_full_match(white, '[0-9]+') AND regexp_full_match(val, '[0-9]+')
  AND average_elo IS NOT NULL
