-- The last feature row of every customer, product and pair.
-- uses: build_features
SELECT
    entity, line_id, customer_id, stockcode, invoicedate, price, month, weekday, hour,
    customer_trade_count, customer_cancellation_rate, product_trade_count, product_rejection_rate
FROM build_features, unnest(['customer', 'product', 'pair']) AS entities (entity)
WHERE entity = 'customer' OR stockcode IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity, if(entity = 'product', NULL, customer_id), if(entity = 'customer', NULL, stockcode)
    ORDER BY invoicedate DESC, line_id DESC
) = 1
