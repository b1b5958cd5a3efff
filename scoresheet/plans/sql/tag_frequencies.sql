SELECT regexp_extract(raw_pgn_line, '^\[(\w+) ', 1) AS tag, split_part(raw_pgn_line, '"', 2) AS tag_value,
       count(*) AS line_count
FROM pgn_lines
WHERE tag <> ''
GROUP BY tag, tag_value
