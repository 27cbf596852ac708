-- The model inputs of the leading pairs.
-- uses: leading_pairs as pairs, search_contexts
SELECT * EXCLUDE (context_id, offer, historical_avg_price, large_quantity) FROM search_contexts
