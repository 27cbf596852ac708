-- The leaf that each of model_rows, identified by line_id, reaches in each tree.
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, model_name, boost_round, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, max_depth := 2)
    FROM response_trees
), walk AS (
    SELECT line_id, tree_id, 0 AS place FROM model_rows, response_trees
    UNION ALL
    SELECT line_id, tree_id, if(CASE feature
        WHEN 'stockcode' THEN list_contains(categories, stockcode)
        WHEN 'customer_id' THEN list_contains(categories, customer_id)
        WHEN 'price' THEN price <= threshold
        WHEN 'month' THEN month <= threshold
        WHEN 'weekday' THEN weekday <= threshold
        WHEN 'hour' THEN hour <= threshold
        WHEN 'customer_trade_count' THEN customer_trade_count <= threshold
        WHEN 'customer_cancellation_rate' THEN customer_cancellation_rate <= threshold
        WHEN 'product_trade_count' THEN product_trade_count <= threshold
        WHEN 'product_rejection_rate' THEN product_rejection_rate <= threshold
        WHEN 'price_deviation' THEN price_deviation <= threshold
    END, left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, place) JOIN model_rows USING (line_id)
    WHERE feature IS NOT NULL
)
SELECT line_id, model_name, boost_round, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, place)
WHERE feature IS NULL
