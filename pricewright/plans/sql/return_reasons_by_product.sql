-- Each product's sales, and its returns by reason.
-- uses: return_reasons
SELECT
    line.stockcode,
    count(*) FILTER (transaction_type = 'positive') AS n_sales,
    coalesce(sum(quantity * price) FILTER (transaction_type = 'positive'), 0) AS sold_value,
    count(*) FILTER (return_reason = 'price_rejection') AS n_price_rejection,
    count(*) FILTER (return_reason = 'quality_issue') AS n_quality_issue,
    count(*) FILTER (return_reason = 'demand_miscalculation') AS n_demand_miscalculation,
    count(*) FILTER (return_reason = 'operational_error') AS n_operational_error,
    count(*) FILTER (return_reason = 'unmatched') AS n_unmatched,
    coalesce(sum(reason.returned_value), 0) AS returned_value,
    coalesce(sum(reason.returned_value), 0) / nullif(sold_value, 0) AS returned_share
FROM clean_invoice_lines AS line LEFT JOIN return_reasons AS reason USING (line_id)
WHERE line.stockcode IS NOT NULL
GROUP BY line.stockcode
