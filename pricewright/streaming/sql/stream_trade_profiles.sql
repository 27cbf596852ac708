-- The profile of every customer and product once all lines have arrived.
-- uses: clean_invoice_lines
SELECT
    entity,
    if(entity = 'customer', customer_id, stockcode) AS entity_id,
    count(*) AS n_lines,
    count(*) FILTER (transaction_type = 'negative') AS n_returns,
    n_returns / n_lines AS return_rate,
    avg(price) AS avg_price,
    max(invoicedate) AS last_invoicedate,
    last(price ORDER BY invoicedate, line_id) AS last_price
FROM clean_invoice_lines, unnest(['customer', 'product']) AS entities (entity)
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
