-- The model inputs of each dated request, from the curated trade before it.
-- uses: build_features
WITH requests AS (SELECT DISTINCT * FROM quote_requests WHERE requested_at IS NOT NULL)
SELECT
    request_id,
    month(requested_at)::INTEGER AS month,
    (isodow(requested_at) - 1)::INTEGER AS weekday,
    hour(requested_at)::INTEGER AS hour,
    customer.n AS customer_trade_count,
    coalesce(customer.rate, 0) AS customer_cancellation_rate,
    product.n AS product_trade_count,
    coalesce(product.rate, 0) AS product_rejection_rate,
    CASE WHEN isfinite(offered_price) AND offered_price >= 0
        THEN coalesce((offered_price - product.usual) / (product.usual + 1e-6), 0)
    END AS price_deviation
FROM
    requests,
    LATERAL (
        SELECT count(*) AS n, avg(1 - is_success) AS rate
        FROM build_features AS line WHERE line.customer_id = requests.customer_id AND invoicedate < requested_at
    ) AS customer,
    LATERAL (
        SELECT count(*) AS n, avg(1 - is_success) AS rate, avg(price) AS usual
        FROM build_features AS line WHERE line.stockcode = requests.stockcode AND invoicedate < requested_at
    ) AS product
