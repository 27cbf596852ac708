-- Each product's totals per day of trade once all lines have arrived.
-- uses: clean_invoice_lines
SELECT
    stockcode,
    invoicedate::DATE AS trade_date,
    count(*) FILTER (transaction_type = 'positive') AS n_sales,
    count(*) FILTER (transaction_type = 'negative') AS n_returns,
    coalesce(sum(abs(quantity) * price) FILTER (transaction_type = 'positive'), 0) AS sold_value,
    coalesce(sum(abs(quantity) * price) FILTER (transaction_type = 'negative'), 0) AS returned_value,
    count(*) FILTER (received_at > invoicedate + INTERVAL 24 HOURS) AS n_late
FROM clean_invoice_lines JOIN (SELECT line_id, received_at FROM invoice_lines) USING (line_id)
WHERE stockcode IS NOT NULL
GROUP BY stockcode, trade_date
