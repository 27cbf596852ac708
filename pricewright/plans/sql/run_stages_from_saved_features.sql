-- The product reports, scores and recommendations, summed up per product.
-- uses: product_price_stats, top_products, price_elasticity, recommend_prices_all_pairs
-- apart: score_responses
SELECT
    stockcode, stats.n_lines, stats.historical_avg_price, large_quantity, position, elasticity, mean_prob_success,
    coalesce(n_pairs, 0) AS n_pairs, coalesce(total_expected_revenue, 0) AS total_expected_revenue
FROM product_price_stats AS stats
LEFT JOIN top_products USING (stockcode)
LEFT JOIN price_elasticity USING (stockcode)
LEFT JOIN (
    SELECT stockcode, avg(prob_success) AS mean_prob_success
    FROM score_responses JOIN build_features USING (line_id)
    GROUP BY stockcode
) USING (stockcode)
LEFT JOIN (
    SELECT stockcode, count(*) AS n_pairs, sum(max_expected_revenue) AS total_expected_revenue
    FROM recommend_prices_all_pairs
    GROUP BY stockcode
) USING (stockcode)
