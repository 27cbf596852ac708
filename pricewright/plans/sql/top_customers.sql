-- The ten customers with the largest sum of unit prices.
-- uses: build_features
SELECT
    customer_id,
    row_number() OVER (ORDER BY round(sum(price), 6) DESC, customer_id)::INTEGER AS position,
    sum(price) AS price_sum
FROM build_features
GROUP BY customer_id
QUALIFY position <= 10
