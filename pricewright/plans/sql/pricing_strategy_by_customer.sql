-- The recommendations of each customer in sum.
-- uses: recommend_prices_all_pairs
SELECT
    customer_id,
    count(*) AS n_pairs,
    count(*) FILTER (historical_avg_price - recommended_price > 1e-9) AS n_cuts,
    count(*) FILTER (recommended_price - historical_avg_price > 1e-9) AS n_raises,
    count(*) FILTER (grid_index IS NULL) AS n_fallback,
    avg(recommended_price / nullif(historical_avg_price, 0)) FILTER (grid_index IS NOT NULL) AS mean_price_ratio,
    sum(max_expected_revenue) AS total_expected_revenue
FROM recommend_prices_all_pairs
GROUP BY customer_id
