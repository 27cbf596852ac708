-- The entries in force, overlaid with the recommendations that earn anything.
-- uses: listed_pairs, recommend_prices_all_pairs
SELECT
    customer_id,
    stockcode,
    coalesce(recommended_price, offer) AS list_price,
    CASE WHEN entry_id IS NULL THEN 'inserted' WHEN recommended_price IS NULL THEN 'kept' ELSE 'updated' END AS action,
    entry_id AS previous_entry_id,
    offer AS previous_price
FROM listed_pairs
FULL JOIN (SELECT * FROM recommend_prices_all_pairs WHERE max_expected_revenue > 0) USING (customer_id, stockcode)
