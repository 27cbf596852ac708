-- The ROC-AUC of success rates from earlier lines and from all lines, by mid-ranks.
-- uses: build_features
WITH rates AS (
    SELECT
        *,
        avg(is_success::DOUBLE) OVER (PARTITION BY customer_id) AS customer_overall,
        avg(is_success::DOUBLE) OVER (PARTITION BY stockcode) AS product_overall
    FROM build_features
), variants AS (
    SELECT *
    FROM
        unnest(['customer', 'product']) AS entities (entity),
        unnest(['point_in_time', 'whole_history']) AS kinds (variant)
), judged AS (
    SELECT entity, variant, is_success, CASE variant
        WHEN 'point_in_time' THEN if(entity = 'customer', customer_success_rate, product_success_rate)
        ELSE if(entity = 'customer', customer_overall, product_overall)
    END AS score
    FROM variants LEFT JOIN rates ON year = 2011 AND (entity = 'customer' OR stockcode IS NOT NULL)
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM judged WINDOW by_score AS (PARTITION BY entity, variant ORDER BY score)
)
SELECT
    entity,
    variant,
    count(is_success) AS n_rows,
    (avg(mid_rank) FILTER (is_success = 1) - (sum(is_success) + 1) / 2) / nullif(sum(1 - is_success), 0) AS roc_auc
FROM ranked
GROUP BY entity, variant
