-- The search contexts of the pairs that have traded.
-- uses: traded_pairs as pairs, search_contexts
SELECT * EXCLUDE (context_id, offer, pair_seen) FROM search_contexts
