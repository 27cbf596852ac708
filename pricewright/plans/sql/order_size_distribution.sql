-- Totals and quantiles of regular and bulk sales by year.
-- uses: build_features
SELECT
    year,
    if(quantity >= 500, 'large', 'regular') AS size_class,
    count(*) AS n_sales,
    sum(quantity) AS total_quantity,
    sum(price * quantity) AS revenue,
    sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY year) AS quantity_share,
    quantile_cont(quantity, 0.5) AS median_quantity,
    quantile_cont(quantity, 0.9) AS p90_quantity,
    quantile_cont(quantity, 0.99) AS p99_quantity,
    max(quantity) AS max_quantity
FROM build_features
WHERE is_success = 1
GROUP BY year, size_class
