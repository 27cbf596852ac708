-- The price scenarios of the replayed sales. The charged price keeps the deviation of its feature row.
-- uses: replayed_sales as search_contexts, price_scenarios
SELECT * REPLACE (if(grid_index < 0, charged_deviation, price_deviation) AS price_deviation) FROM price_scenarios
