-- The lines with a defect, and the original text of the field at fault.
-- uses: judged_lines
SELECT
    line_id,
    reason,
    CASE
        WHEN reason = 'no_date' THEN raw.invoicedate
        WHEN reason = 'no_customer' THEN raw.customer_id
        WHEN reason IN ('no_quantity', 'nonpositive_sale') THEN raw.quantity
        ELSE raw.price
    END AS raw_value,
    received_at
FROM judged_lines JOIN invoice_lines AS raw USING (line_id)
WHERE reason IS NOT NULL
