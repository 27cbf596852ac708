-- Each model's test-year metric after every boosting round, until ten in a row bring no new best.
-- uses: training_sets as model_rows, reached_leaves
WITH RECURSIVE scores AS (
    SELECT
        model_name,
        boost_round,
        CASE model_name
            WHEN 'success' THEN is_success WHEN 'large_order' THEN is_large_order ELSE quantity_log
        END AS label,
        sum(sum(leaf_value)) OVER (PARTITION BY model_name, line_id ORDER BY boost_round) AS score
    FROM reached_leaves JOIN model_rows USING (line_id)
    WHERE period = 'test' AND label IS NOT NULL
    GROUP BY model_name, boost_round, line_id, label
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores WINDOW by_score AS (PARTITION BY model_name, boost_round ORDER BY score)
), metrics AS (
    SELECT
        model_name,
        boost_round,
        row_number() OVER (PARTITION BY model_name ORDER BY boost_round) AS step,
        CASE model_name
            WHEN 'quantity' THEN sqrt(avg((score - label) ** 2))
            ELSE (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
        END AS metric_value,
        if(model_name = 'quantity', -metric_value, metric_value) AS merit
    FROM ranked
    GROUP BY model_name, boost_round
), visited AS (
    SELECT model_name, step, step AS best_step, merit AS best_merit FROM metrics WHERE step = 1 AND merit IS NOT NULL
    UNION ALL
    SELECT
        metrics.model_name,
        metrics.step,
        if(merit - best_merit > 1e-12, metrics.step, best_step),
        if(merit - best_merit > 1e-12, merit, best_merit)
    FROM visited JOIN metrics ON metrics.model_name = visited.model_name AND metrics.step = visited.step + 1
    WHERE visited.step - best_step < 10
)
SELECT model_name, boost_round, metric_value, step = max(best_step) OVER (PARTITION BY model_name) AS is_best
FROM visited JOIN metrics USING (model_name, step)
