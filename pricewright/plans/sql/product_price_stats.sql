-- Each product's mean price and median bulk order.
-- uses: build_features as priced_lines
SELECT
    stockcode,
    count(*) AS n_lines,
    avg(price) AS historical_avg_price,
    count(*) FILTER (quantity >= 500) AS n_large,
    median(quantity) FILTER (quantity >= 500) AS large_median,
    coalesce(large_median, (SELECT median(quantity) FROM priced_lines WHERE quantity >= 500), 500) AS large_quantity
FROM priced_lines
WHERE stockcode IS NOT NULL
GROUP BY stockcode
