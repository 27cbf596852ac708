-- Each curated line with its outcome, its calendar and the history of its customer and product.
-- uses: curate_transactions
WITH labelled AS (
    SELECT
        * REPLACE (abs(quantity) AS quantity),
        (transaction_type = 'positive')::INTEGER AS is_success,
        year(invoicedate)::INTEGER AS year,
        month(invoicedate)::INTEGER AS month,
        (isodow(invoicedate) - 1)::INTEGER AS weekday,
        hour(invoicedate)::INTEGER AS hour
    FROM curate_transactions
)
SELECT
    *,
    count(*) OVER customer AS customer_trade_count,
    coalesce(avg(is_success::DOUBLE) OVER customer, 0) AS customer_success_rate,
    coalesce(1 - avg(is_success::DOUBLE) OVER customer, 0) AS customer_cancellation_rate,
    count(*) OVER product AS product_trade_count,
    coalesce(avg(is_success::DOUBLE) OVER product, 0) AS product_success_rate,
    coalesce(1 - avg(is_success::DOUBLE) OVER product, 0) AS product_rejection_rate,
    coalesce((price - avg(price) OVER product) / (avg(price) OVER product + 1e-6), 0) AS price_deviation
FROM labelled
WINDOW
    customer AS (
        PARTITION BY customer_id
        ORDER BY invoicedate, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    product AS (
        PARTITION BY stockcode, CASE WHEN stockcode IS NULL THEN line_id END
        ORDER BY invoicedate, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
