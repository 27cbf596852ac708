-- Each returned sale with the total of its returns.
-- uses: curate_transactions
WITH totals AS (
    SELECT pos_id, sold_quantity, count(*) AS n_returns, sum(returned_quantity) AS returned_quantity
    FROM match_returns JOIN return_candidates USING (neg_id, pos_id)
    GROUP BY ALL
)
SELECT
    totals.*,
    returned_quantity - sold_quantity > 1e-9 AS over_returned,
    line_id IS NULL AS removed,
    if(removed, greatest(sold_quantity - returned_quantity, 0), 0) AS lost_quantity
FROM totals LEFT JOIN curate_transactions ON line_id = pos_id
