-- Each search context with its winning grid price, or the fallback, and the verdict on its offer.
-- uses: scenario_revenues
WITH winners AS (
    SELECT DISTINCT ON (context_id) *
    FROM scenario_revenues
    WHERE grid_index >= 0 AND prob_success >= 0.2 AND expected_revenue > 0
    ORDER BY context_id, expected_revenue DESC, grid_index
)
SELECT
    search_contexts.*,
    coalesce(winners.price, search_contexts.historical_avg_price) AS recommended_price,
    coalesce(winners.expected_revenue, 0) AS max_expected_revenue,
    winners.grid_index,
    offered.prob_success AS offer_prob_success,
    offered.expected_revenue AS offer_revenue
FROM search_contexts
LEFT JOIN winners USING (context_id)
LEFT JOIN (SELECT * FROM scenario_revenues WHERE grid_index < 0) AS offered USING (context_id)
