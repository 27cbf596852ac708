-- Each product's least-squares line of ln(quantity) on ln(price).
-- uses: build_features
SELECT
    stockcode,
    count(*) AS n_sales,
    count(DISTINCT price) AS n_prices,
    CASE WHEN n_prices > 1 THEN regr_slope(ln(quantity), ln(price)) END AS elasticity,
    CASE WHEN n_prices > 1 THEN regr_intercept(ln(quantity), ln(price)) END AS intercept
FROM build_features
WHERE is_success = 1 AND quantity < 500 AND price > 0 AND stockcode IS NOT NULL
GROUP BY stockcode
