-- The fifteen recommendations with the highest expected revenue.
-- uses: recommend_prices
SELECT
    row_number() OVER (ORDER BY round(max_expected_revenue, 6) DESC, customer_id, stockcode)::INTEGER AS position,
    customer_id || '-' || stockcode AS pair_label,
    *
FROM recommend_prices
QUALIFY position <= 15
