-- Actual and expected revenue of the replayed sales by month.
-- uses: replayed_scenarios as model_rows, searched_contexts
SELECT
    month,
    count(*) AS n_sales,
    sum(offer * quantity) AS actual_revenue,
    sum(offer_revenue) AS expected_at_charged,
    sum(max_expected_revenue) AS expected_at_best,
    count(*) FILTER (grid_index IS NULL) AS n_fallback
FROM searched_contexts
GROUP BY month
