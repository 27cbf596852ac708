-- The search over all traded pairs under six limits on the chance of acceptance.
-- uses: traded_pairs as pairs, searched_contexts
WITH gates AS (
    SELECT unnest([0, 20, 50, 80, 90, 95]) AS min_success_percent
), winners AS (
    SELECT DISTINCT ON (min_success_percent, context_id)
        min_success_percent, context_id, grid_index AS place, expected_revenue
    FROM gates JOIN scenario_revenues ON prob_success >= min_success_percent / 100 AND expected_revenue > 0
    ORDER BY min_success_percent, context_id, expected_revenue DESC, grid_index
)
SELECT
    min_success_percent,
    count(place) AS n_priced,
    count(context_id) - count(place) AS n_fallback,
    count(*) FILTER (place IS DISTINCT FROM grid_index) AS n_changed,
    coalesce(sum(expected_revenue), 0) AS total_expected_revenue
FROM gates LEFT JOIN searched_contexts ON true LEFT JOIN winners USING (min_success_percent, context_id)
GROUP BY min_success_percent
