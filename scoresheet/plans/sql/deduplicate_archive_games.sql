SELECT max(block_id) AS block_id, nullif(h.site, '') AS site, arg_max(h.archive_id, h.block_id) AS archive_id,
       arg_max_null(result, h.block_id) AS result, count(*) AS copies,
       count(DISTINCT block_text) AS versions, count(DISTINCT h.archive_id) AS archives
FROM {{headers}} AS h
GROUP BY nullif(h.site, ''), CASE WHEN coalesce(h.site, '') = '' THEN h.block_id END
