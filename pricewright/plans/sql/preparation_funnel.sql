-- What became of each month's delivered lines.
-- uses: curate_transactions
SELECT
    date_trunc('month', received_at)::DATE AS received_month,
    count(*) AS n_raw,
    count(clean.line_id) AS n_clean,
    count(*) FILTER (clean.transaction_type = 'negative' AND kept.line_id IS NULL) AS n_dropped_returns,
    count(*) FILTER (clean.transaction_type = 'positive' AND kept.line_id IS NULL) AS n_dropped_sales,
    count(kept.line_id) AS n_curated,
    count(*) FILTER (kept.transaction_type = 'negative') AS n_rejections
FROM invoice_lines AS raw
LEFT JOIN clean_invoice_lines AS clean ON clean.line_id = raw.line_id
LEFT JOIN curate_transactions AS kept ON kept.line_id = raw.line_id
GROUP BY received_month
