-- The model inputs and product terms of those pairs whose customer and product have both traded.
-- uses: latest_snapshots, product_price_stats
SELECT
    row_number() OVER () AS context_id,
    pairs.*,
    own.line_id IS NOT NULL AS pair_seen,
    coalesce(own.month, customer.month) AS month,
    coalesce(own.weekday, customer.weekday) AS weekday,
    coalesce(own.hour, customer.hour) AS hour,
    coalesce(own.customer_trade_count, customer.customer_trade_count) AS customer_trade_count,
    coalesce(own.customer_cancellation_rate, customer.customer_cancellation_rate) AS customer_cancellation_rate,
    coalesce(own.product_trade_count, product.product_trade_count) AS product_trade_count,
    coalesce(own.product_rejection_rate, product.product_rejection_rate) AS product_rejection_rate,
    historical_avg_price,
    large_quantity
FROM pairs
JOIN product_price_stats AS stats ON stats.stockcode = pairs.stockcode
JOIN latest_snapshots AS customer ON customer.entity = 'customer' AND customer.customer_id = pairs.customer_id
JOIN latest_snapshots AS product ON product.entity = 'product' AND product.stockcode = pairs.stockcode
LEFT JOIN latest_snapshots AS own
    ON own.entity = 'pair' AND own.customer_id = pairs.customer_id AND own.stockcode = pairs.stockcode
