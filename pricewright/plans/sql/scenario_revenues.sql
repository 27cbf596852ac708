-- The expected quantity and revenue of every price scenario.
-- uses: price_scenarios as model_rows, scored_rows
SELECT
    *,
    (1 - prob_large_order) * pred_regular_qty + prob_large_order * large_quantity AS expected_quantity,
    price * prob_success * expected_quantity AS expected_revenue
FROM scored_rows
