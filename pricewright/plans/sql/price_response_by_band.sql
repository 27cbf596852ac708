-- Outcomes by tenths of price deviation.
-- uses: build_features
SELECT
    least(greatest(floor(10 * price_deviation + 0.5), -5), 10)::INTEGER AS band,
    count(*) AS n_lines,
    avg(1 - is_success) AS rejection_rate,
    count(*) FILTER (is_success = 1) AS n_sales,
    avg((quantity >= 500)::INTEGER) FILTER (is_success = 1) AS large_order_rate,
    avg(quantity) FILTER (is_success = 1 AND quantity < 500) AS mean_regular_quantity
FROM build_features
WHERE product_trade_count > 0
GROUP BY band
