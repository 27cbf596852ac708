-- The test year's rows whose customer, product or pair has no earlier year.
-- uses: build_features
WITH flagged AS (
    SELECT
        *,
        min(year) OVER (PARTITION BY customer_id) = 2011 AS new_customer,
        min(year) OVER (PARTITION BY stockcode) = 2011 AND stockcode IS NOT NULL AS new_product,
        min(year) OVER (PARTITION BY customer_id, stockcode) = 2011 AND stockcode IS NOT NULL AS new_pair
    FROM build_features
)
SELECT
    month,
    count(*) AS n_rows,
    count(*) FILTER (new_customer) AS n_new_customer_rows,
    count(*) FILTER (new_product) AS n_new_product_rows,
    count(*) FILTER (new_pair) AS n_new_pair_rows,
    count(DISTINCT customer_id) FILTER (new_customer) AS n_new_customers,
    count(DISTINCT stockcode) FILTER (new_product) AS n_new_products
FROM flagged
WHERE year = 2011
GROUP BY month
