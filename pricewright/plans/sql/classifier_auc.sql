-- The ROC-AUC of both classifiers in each year, by mid-ranks.
-- uses: classifier_cases
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM classifier_cases WINDOW by_score AS (PARTITION BY model_name, year ORDER BY score)
)
SELECT
    model_name,
    year,
    count(*) FILTER (outcome = 1) AS n_positive,
    count(*) FILTER (outcome = 0) AS n_negative,
    (avg(mid_rank) FILTER (outcome = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc
FROM ranked
GROUP BY model_name, year
