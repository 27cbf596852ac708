-- Every grid price of the leading pairs.
-- uses: leading_pairs as pairs, scenario_revenues
SELECT
    customer_id, stockcode, grid_index, price, prob_success, prob_large_order, pred_regular_qty,
    expected_quantity, expected_revenue, prob_success >= 0.2 AS feasible
FROM scenario_revenues
