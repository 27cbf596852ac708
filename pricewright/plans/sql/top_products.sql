-- The twenty products with the largest sum of unit prices, postage aside.
-- uses: build_features
SELECT
    stockcode,
    row_number() OVER (ORDER BY round(sum(price), 6) DESC, stockcode)::INTEGER AS position,
    sum(price) AS price_sum
FROM build_features
WHERE stockcode <> 'DOT'
GROUP BY stockcode
QUALIFY position <= 20
