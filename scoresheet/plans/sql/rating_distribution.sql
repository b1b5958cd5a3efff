SELECT time_category, count(*) AS games, avg(rating) AS mean_elo, min(rating) AS min_elo,
       quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50,
       quantile_cont(rating, 0.75) AS p75, quantile_cont(rating, 0.99) AS p99, max(rating) AS max_elo
FROM (SELECT {{time_category}} AS time_category, (white_elo::BIGINT + black_elo) / 2 AS rating FROM games)
WHERE rating IS NOT NULL
GROUP BY time_category
