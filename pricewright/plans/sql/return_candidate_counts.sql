-- How many sales compete for each return.
-- uses: return_candidates
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY neg_id ORDER BY delta_hours) = 1 AS is_latest,
        rank() OVER (PARTITION BY neg_id ORDER BY delta_hours, qty_diff) = 1 AS is_best
    FROM return_candidates
)
SELECT
    line_id AS neg_id,
    count(pos_id) AS n_candidates,
    count(*) FILTER (is_latest) AS n_latest,
    count(*) FILTER (is_best) AS n_tied,
    min(qty_diff) FILTER (is_latest) AS min_qty_diff,
    min(delta_hours) AS min_delta_hours,
    max(delta_hours) AS max_delta_hours
FROM clean_invoice_lines LEFT JOIN ranked ON ranked.neg_id = line_id
WHERE transaction_type = 'negative'
GROUP BY line_id
