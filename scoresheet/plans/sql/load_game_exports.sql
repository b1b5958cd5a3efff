WITH judged AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){7}') THEN [
               CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS cells
    FROM export_lines
    WHERE csv_line NOT IN ('', 'Event,Site,Date,White,Black,Result,Moves')
)
SELECT line_id, CASE WHEN cells IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       cells[1] AS event, cells[2] AS site,
       CASE WHEN regexp_full_match(cells[3], '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND cells[3] >= '0001'
            THEN try_strptime(cells[3], '%Y.%m.%d')::DATE END AS game_date,
       cells[4] AS white, cells[5] AS black, cells[6] AS result, cells[7] AS moves
FROM judged
