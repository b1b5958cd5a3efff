SELECT floor((white_elo::BIGINT + black_elo) / 400)::BIGINT * 200 AS level, {{time_category}} AS time_category,
       count(*) AS games, avg({{white_score}}) AS white_score,
       stddev_samp({{white_score}}) / sqrt(count(*)) AS standard_error,
       CASE WHEN white_score NOT IN (0, 1) THEN 400 * log10(white_score / (1 - white_score)) END AS edge_elo
FROM games
WHERE {{finished}} AND abs(white_elo::BIGINT - black_elo) <= 50
GROUP BY level, time_category
