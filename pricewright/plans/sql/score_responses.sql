-- The responses of the supplied models to every feature row.
-- uses: build_features as model_rows, scored_rows
SELECT line_id, prob_success, prob_large_order, pred_regular_qty FROM scored_rows
