-- Every return with every earlier sale of its customer and product.
-- uses: clean_invoice_lines
SELECT
    returned.line_id AS neg_id,
    sold.line_id AS pos_id,
    date_diff('second', sold.invoicedate, returned.invoicedate) / 3600 AS delta_hours,
    abs(returned.quantity) AS returned_quantity,
    sold.quantity AS sold_quantity,
    abs(sold.quantity + returned.quantity) AS qty_diff
FROM (SELECT * FROM clean_invoice_lines WHERE transaction_type = 'negative') AS returned
JOIN (SELECT * FROM clean_invoice_lines WHERE transaction_type = 'positive') AS sold USING (customer_id, stockcode)
WHERE sold.invoicedate < returned.invoicedate
