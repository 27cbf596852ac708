-- The test year's sales of products with earlier statistics, each as its own search context.
-- uses: training_period_lines as priced_lines, product_price_stats
SELECT
    row_number() OVER () AS context_id,
    * EXCLUDE (line_id, price, price_deviation),
    price AS offer,
    price_deviation AS charged_deviation
FROM build_features JOIN product_price_stats USING (stockcode)
WHERE year = 2011 AND is_success = 1 AND stockcode <> 'DOT'
