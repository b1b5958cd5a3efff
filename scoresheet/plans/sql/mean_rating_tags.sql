WITH ratings AS (
    SELECT archive_id, raw_pgn_line[2:9] AS tag, split_part(raw_pgn_line, '"', 2) AS val,
           CASE WHEN regexp_full_match(val, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(val AS DOUBLE) END AS num
    FROM pgn_lines
    WHERE starts_with(raw_pgn_line, '[WhiteElo ') OR starts_with(raw_pgn_line, '[BlackElo ')
)
SELECT archive_id, tag, count(*) AS tag_lines, count(num) AS numeric_lines,
       coalesce(sum(num), 0) / count(*) AS mean_all, avg(num) AS mean_numeric
FROM ratings
GROUP BY archive_id, tag
