-- The trade of each pair while each of its dated entries was in force.
-- uses: curate_transactions
WITH versions AS (
    SELECT DISTINCT ON (customer_id, stockcode, updated_at) *
    FROM price_list
    WHERE customer_id IS NOT NULL AND stockcode IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY customer_id, stockcode, updated_at, entry_id DESC
),
periods AS (
    SELECT
        entry_id, customer_id, stockcode,
        CASE WHEN isfinite(list_price) AND list_price >= 0 THEN list_price END AS list_price,
        updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY customer_id, stockcode ORDER BY updated_at) AS valid_to
    FROM versions
),
totals AS (
    SELECT
        periods.*,
        count(*) FILTER (transaction_type = 'positive') AS n_sales,
        count(*) FILTER (transaction_type = 'negative') AS n_rejections,
        coalesce(sum(quantity) FILTER (transaction_type = 'positive'), 0) AS sold_quantity,
        coalesce(sum(price * quantity) FILTER (transaction_type = 'positive'), 0) AS revenue
    FROM periods
    LEFT JOIN curate_transactions AS line
        ON line.customer_id = periods.customer_id AND line.stockcode = periods.stockcode
        AND invoicedate >= valid_from AND invoicedate < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT
    *,
    n_rejections / nullif(n_sales + n_rejections, 0) AS rejection_rate,
    revenue / nullif(sold_quantity, 0) AS charged_price
FROM totals
