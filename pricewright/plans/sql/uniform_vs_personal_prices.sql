-- Each product's best single grid price beside its personal ones.
-- uses: recommend_prices_all_pairs
WITH personal AS (
    SELECT
        stockcode,
        historical_avg_price,
        count(*) AS n_customers,
        sum(max_expected_revenue) AS personal_revenue,
        min(recommended_price) FILTER (max_expected_revenue > 0) AS min_personal_price,
        max(recommended_price) FILTER (max_expected_revenue > 0) AS max_personal_price
    FROM recommend_prices_all_pairs
    GROUP BY stockcode, historical_avg_price
), uniform AS (
    SELECT stockcode, price, sum(expected_revenue) AS total
    FROM scenario_revenues
    WHERE prob_success >= 0.2 AND expected_revenue > 0
    GROUP BY stockcode, grid_index, price
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY total DESC, grid_index) = 1
)
SELECT personal.*, coalesce(price, historical_avg_price) AS uniform_price, coalesce(total, 0) AS uniform_revenue
FROM personal LEFT JOIN uniform USING (stockcode)
