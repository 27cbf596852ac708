-- The best price of each traded pair.
-- uses: traded_pairs as pairs, searched_contexts
SELECT customer_id, stockcode, historical_avg_price, recommended_price, max_expected_revenue, grid_index
FROM searched_contexts
