-- The model inputs, the labels and the period of every feature row.
-- uses: build_features
SELECT
    line_id,
    CASE WHEN year < 2011 THEN 'train' WHEN year = 2011 THEN 'test' ELSE 'later' END AS period,
    price, stockcode, customer_id, month, weekday, hour,
    customer_trade_count, customer_cancellation_rate, product_trade_count, product_rejection_rate, price_deviation,
    is_success,
    CASE WHEN is_success = 1 THEN (quantity >= 500)::INTEGER END AS is_large_order,
    CASE WHEN is_large_order = 0 THEN ln(1 + quantity) END AS quantity_log
FROM build_features
