SELECT row_number() OVER (ORDER BY line_count DESC, tag_value DESC)::INTEGER AS rank,
       tag_value AS opening, line_count AS games
FROM {{tag_frequencies}}
WHERE tag = 'Opening'
QUALIFY rank <= 10
