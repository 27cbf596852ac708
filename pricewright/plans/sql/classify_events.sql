-- The label of every clean line, and the sale that it removes.
-- uses: return_reasons
SELECT
    line_id,
    coalesce(label, 'positive') AS event_type,
    CASE WHEN removes_sale THEN pos_id END AS paired_pos_id_to_remove
FROM clean_invoice_lines
LEFT JOIN return_reasons USING (line_id)
LEFT JOIN (VALUES
    ('unmatched', 'price_rejection', false),
    ('price_rejection', 'price_rejection', false),
    ('quality_issue', 'quality_return', true),
    ('demand_miscalculation', 'other_return', true),
    ('operational_error', 'other_return', true)
) AS labels (return_reason, label, removes_sale) USING (return_reason)
