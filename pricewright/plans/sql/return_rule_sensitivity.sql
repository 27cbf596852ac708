-- The labels and the size of the curated ledger under other limits.
-- uses: match_returns
WITH limits AS (
    SELECT *
    FROM unnest([6, 12, 24, 48, 72]) AS hours (hours_limit), unnest([50, 80, 95, 100]) AS ratios (ratio_percent)
), noise AS (
    SELECT
        hours_limit,
        ratio_percent,
        count(neg_id) AS n_noise,
        count(*) FILTER (return_ratio >= ratio_percent / 100) AS n_quality_return,
        count(DISTINCT pos_id) AS n_removed_sales
    FROM limits LEFT JOIN match_returns ON delta_hours >= hours_limit OR return_ratio < ratio_percent / 100
    GROUP BY hours_limit, ratio_percent
)
SELECT
    hours_limit,
    ratio_percent,
    (SELECT count(*) FROM clean_invoice_lines WHERE transaction_type = 'negative') - n_noise AS n_price_rejection,
    n_quality_return,
    n_noise - n_quality_return AS n_other_return,
    n_removed_sales,
    (SELECT count(*) FROM clean_invoice_lines) - n_noise - n_removed_sales AS n_curated
FROM noise
