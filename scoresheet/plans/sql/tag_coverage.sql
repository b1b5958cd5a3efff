WITH headers AS (
    SELECT * FROM pgn_blocks WHERE starts_with(block_text, '[Event ')
), per_header AS (
    SELECT regexp_extract(line, '^\[(\w+) ', 1) AS tag, count(*) AS lines,
           count(*) FILTER (split_part(line, '"', 2) IN ('', '?')) AS unknowns,
           max(length(split_part(line, '"', 2))) AS longest
    FROM (SELECT block_id, unnest(string_split(block_text, chr(10))) AS line FROM headers)
    WHERE tag <> ''
    GROUP BY block_id, tag
)
SELECT tag, count(*) AS headers_with, count(*) FILTER (lines > 1) AS headers_repeating,
       sum(unknowns)::BIGINT AS unknown_values, max(longest)::INTEGER AS longest_value,
       (20000 * count(*) // (SELECT count(*) FROM headers) + 1) // 2 / 100 AS coverage_pct
FROM per_header
GROUP BY tag
