-- The price list entry in force for each pair, with its price if that is finite.
SELECT DISTINCT ON (customer_id, stockcode)
    entry_id, customer_id, stockcode, CASE WHEN isfinite(list_price) THEN list_price END AS offer
FROM price_list
WHERE customer_id IS NOT NULL AND stockcode IS NOT NULL
ORDER BY customer_id, stockcode, updated_at DESC NULLS LAST, entry_id DESC
