WITH lines AS (
    SELECT block_id, line, nullif(regexp_extract(line, '^\[(\w+) ', 1), '') AS tag
    FROM (SELECT block_id, unnest(string_split(block_text, chr(10))) AS line FROM pgn_blocks)
), shapes AS (
    SELECT block_id, count(tag) > count(DISTINCT tag) AS repeats,
           bool_or(NOT regexp_full_match(line, '(?s)\[\w+ ".*"\]')) AS malformed
    FROM lines
    GROUP BY block_id
), rules AS (
    SELECT block_id, archive_id, unnest([
        CASE WHEN white_elo IS NULL THEN 'white_elo' END,
        CASE WHEN black_elo IS NULL THEN 'black_elo' END,
        CASE WHEN coalesce(result, '') NOT IN ('1-0', '0-1', '1/2-1/2', '*') THEN 'result' END,
        CASE WHEN NOT regexp_full_match(coalesce(time_control, ''), '-|[0-9]+\+[0-9]+') THEN 'time_control' END,
        CASE WHEN coalesce(opening, '') IN ('', '?') THEN 'opening' END,
        CASE WHEN repeats THEN 'repeated_tag' END,
        CASE WHEN malformed THEN 'malformed_line' END
    ]) AS rule_name
    FROM {{headers}} JOIN shapes USING (block_id)
)
SELECT block_id, rule_name, archive_id FROM rules WHERE rule_name IS NOT NULL
