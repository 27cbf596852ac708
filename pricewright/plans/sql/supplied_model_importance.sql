-- The ten inputs with the most gain in each supplied model.
SELECT
    model_name,
    node.feature AS feature,
    row_number() OVER (PARTITION BY model_name ORDER BY round(sum(node.gain), 6) DESC, node.feature)::INTEGER
        AS position,
    sum(node.gain) AS total_gain,
    count(*) AS n_splits
FROM (SELECT model_name, unnest(nodes) AS node FROM response_trees)
WHERE node.feature IS NOT NULL
GROUP BY model_name, node.feature
HAVING total_gain > 0
QUALIFY position <= 10
