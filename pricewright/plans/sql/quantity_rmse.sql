-- The quantity model's error on regular sales in each year.
-- uses: build_features as model_rows, scored_rows
SELECT
    year,
    count(*) AS n_sales,
    count(*) FILTER (pred_regular_qty < 0) AS n_floored,
    sqrt(avg((quantity - greatest(pred_regular_qty, 0)) ** 2)) AS rmse,
    avg(quantity) AS mean_quantity,
    avg(greatest(pred_regular_qty, 0)) AS mean_prediction
FROM scored_rows
WHERE is_success = 1 AND quantity < 500
GROUP BY year
