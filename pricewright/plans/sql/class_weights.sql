-- The class counts of both classifiers and the weight of their positive rows.
-- uses: training_sets
SELECT
    'success' AS model_name,
    count(*) FILTER (is_success = 1) AS n_positive,
    count(*) FILTER (is_success = 0) AS n_negative,
    greatest(n_positive, 1) / greatest(n_negative, 1) AS positive_weight
FROM training_sets
UNION ALL
SELECT
    'large_order',
    count(*) FILTER (is_large_order = 1) AS n_positive,
    count(*) FILTER (is_large_order = 0) AS n_negative,
    greatest(n_negative, 1) / greatest(n_positive, 1)
FROM training_sets
WHERE period = 'train'
