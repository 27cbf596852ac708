-- Each search context at its twenty grid prices, and at its offer under place -1.
-- uses: search_contexts
SELECT
    *,
    21 * context_id + grid_index AS line_id,
    greatest(0.01, 0.7 * historical_avg_price) AS low,
    if(grid_index < 0, offer, low + grid_index * (1.5 * historical_avg_price - low) / 19) AS price,
    (price - historical_avg_price) / (historical_avg_price + 1e-6) AS price_deviation
FROM search_contexts, (SELECT range::INTEGER AS grid_index FROM range(-1, 20))
WHERE grid_index >= 0 OR offer IS NOT NULL
