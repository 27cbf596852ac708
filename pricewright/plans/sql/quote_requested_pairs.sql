-- The answer to each request.
-- uses: requested_pairs as pairs, searched_contexts
SELECT
    pairs.request_id,
    if(context_id IS NULL, 'skipped', if(max_expected_revenue > 0, 'priced', 'fallback')) AS status,
    pairs.customer_id,
    pairs.stockcode,
    coalesce(stats.historical_avg_price, 1) AS historical_avg_price,
    recommended_price,
    max_expected_revenue
FROM pairs
LEFT JOIN product_price_stats AS stats ON stats.stockcode = pairs.stockcode
LEFT JOIN searched_contexts ON searched_contexts.request_id = pairs.request_id
