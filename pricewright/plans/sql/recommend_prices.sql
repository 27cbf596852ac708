-- The best price of each leading pair.
-- uses: leading_pairs as pairs, searched_contexts
SELECT customer_id, stockcode, historical_avg_price, recommended_price, max_expected_revenue FROM searched_contexts
