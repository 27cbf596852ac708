-- Each of model_rows with the three responses.
-- uses: reached_leaves
WITH sums AS (
    SELECT
        line_id,
        sum(leaf_value) FILTER (model_name = 'success') AS success_sum,
        sum(leaf_value) FILTER (model_name = 'large_order') AS large_order_sum,
        sum(leaf_value) FILTER (model_name = 'quantity') AS quantity_sum
    FROM reached_leaves
    GROUP BY line_id
)
SELECT
    model_rows.*,
    1 / (1 + exp(-coalesce(success_sum, 0))) AS prob_success,
    1 / (1 + exp(-coalesce(large_order_sum, 0))) AS prob_large_order,
    exp(coalesce(quantity_sum, 0)) - 1 AS pred_regular_qty
FROM model_rows LEFT JOIN sums USING (line_id)
