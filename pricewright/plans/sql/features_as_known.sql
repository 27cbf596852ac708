-- Each curated line's history among the earlier lines that no return had removed by then.
-- uses: curate_transactions
WITH events AS (
    SELECT * FROM clean_invoice_lines JOIN classify_events USING (line_id)
), spans AS (
    SELECT
        customer_id, stockcode, price, invoicedate AS known_after, (event_type <> 'positive')::INTEGER AS is_return,
        coalesce(
            (SELECT min(invoicedate) FROM events AS remover WHERE remover.paired_pos_id_to_remove = events.line_id),
            'infinity'
        ) AS known_until
    FROM events
    WHERE paired_pos_id_to_remove IS NULL
)
SELECT
    line_id,
    customer.n AS customer_trade_count,
    coalesce(customer.rate, 0) AS customer_cancellation_rate,
    product.n AS product_trade_count,
    coalesce(product.rate, 0) AS product_rejection_rate,
    coalesce((price - product.usual) / (product.usual + 1e-6), 0) AS price_deviation
FROM
    curate_transactions AS line,
    LATERAL (
        SELECT count(*) AS n, avg(is_return) AS rate
        FROM spans
        WHERE spans.customer_id = line.customer_id AND known_after < invoicedate AND invoicedate <= known_until
    ) AS customer,
    LATERAL (
        SELECT count(*) AS n, avg(is_return) AS rate, avg(spans.price) AS usual
        FROM spans
        WHERE spans.stockcode = line.stockcode AND known_after < invoicedate AND invoicedate <= known_until
    ) AS product
