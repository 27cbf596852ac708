-- The score and the outcome of every feature row that a classifier applies to.
-- uses: build_features as model_rows, scored_rows
SELECT 'success' AS model_name, year, month, prob_success AS score, is_success AS outcome FROM scored_rows
UNION ALL
SELECT 'large_order', year, month, prob_large_order, (quantity >= 500)::INTEGER FROM scored_rows WHERE is_success = 1
