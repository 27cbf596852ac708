-- Why each return happened, from how soon it came and how much it reversed.
-- uses: match_returns
SELECT
    line_id,
    customer_id,
    stockcode,
    pos_id,
    CASE
        WHEN pos_id IS NULL THEN 'unmatched'
        WHEN delta_hours < 24 THEN if(return_ratio >= 0.95, 'price_rejection', 'operational_error')
        ELSE if(return_ratio >= 0.95, 'quality_issue', 'demand_miscalculation')
    END AS return_reason,
    abs(quantity) * price AS returned_value
FROM clean_invoice_lines LEFT JOIN match_returns ON neg_id = line_id
WHERE transaction_type = 'negative'
