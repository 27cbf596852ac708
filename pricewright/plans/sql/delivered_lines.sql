-- The raw lines that preparation starts from.
SELECT line_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM invoice_lines
