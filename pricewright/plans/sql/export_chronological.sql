-- The curated ledger, numbered in time order.
-- uses: curate_transactions
SELECT
    row_number() OVER (ORDER BY invoicedate, line_id) - 1 AS row_no,
    line_id, invoicedate, invoice, customer_id, stockcode, quantity, price
FROM curate_transactions
