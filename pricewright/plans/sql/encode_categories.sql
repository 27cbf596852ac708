-- Customers and products, numbered in text order.
-- uses: build_features
SELECT
    column_name,
    category,
    row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
    count(*) AS n_rows
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS category FROM build_features
    UNION ALL
    SELECT 'stockcode', stockcode FROM build_features WHERE stockcode IS NOT NULL
)
GROUP BY column_name, category
