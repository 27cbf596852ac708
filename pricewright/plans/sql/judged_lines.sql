-- Parsed lines with their kind and their first defect, if any.
-- uses: parse_invoice_lines
SELECT
    *,
    CASE WHEN starts_with(invoice, 'C') THEN 'negative' ELSE 'positive' END AS transaction_type,
    CASE
        WHEN invoicedate IS NULL THEN 'no_date'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN quantity IS NULL THEN 'no_quantity'
        WHEN price IS NULL THEN 'no_price'
        WHEN transaction_type = 'positive' AND quantity <= 0 THEN 'nonpositive_sale'
        WHEN price < 0 THEN 'negative_price'
    END AS reason
FROM parse_invoice_lines
