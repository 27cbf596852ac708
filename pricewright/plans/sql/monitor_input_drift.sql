-- The population stability index of each model input in each month from the test year on.
-- uses: build_features
WITH inputs AS (
    UNPIVOT (
        SELECT
            year, month, price, weekday::DOUBLE AS weekday, hour::DOUBLE AS hour,
            customer_trade_count::DOUBLE AS customer_trade_count, customer_cancellation_rate,
            product_trade_count::DOUBLE AS product_trade_count, product_rejection_rate, price_deviation
        FROM build_features
    ) ON COLUMNS(* EXCLUDE (year, month)) INTO NAME feature VALUE amount
),
base AS (SELECT feature, list(amount ORDER BY amount) AS sorted FROM inputs WHERE year < 2011 GROUP BY feature),
limits AS (
    SELECT
        feature, sorted[1] AS lowest, sorted[-1] AS highest,
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM base
),
binned AS (SELECT *, len([cut FOR cut IN cuts IF amount - cut > 1e-8]) AS bin FROM inputs JOIN limits USING (feature)),
shares AS (
    SELECT
        feature, if(year < 2011, NULL, year) AS in_year, if(year < 2011, NULL, month) AS in_month, number,
        count(*) AS n_rows,
        count(*) FILTER (amount - highest > 1e-8 OR lowest - amount > 1e-8) AS n_outside,
        greatest(count(*) FILTER (bin = number) / count(*), 0.0001) AS share
    FROM binned, range(10) AS bins(number)
    GROUP BY ALL
)
SELECT
    feature, later.in_year AS year, later.in_month AS month, later.n_rows,
    sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS psi,
    later.n_outside
FROM shares AS later JOIN shares AS earlier USING (feature, number)
WHERE later.in_year IS NOT NULL AND earlier.in_year IS NULL
GROUP BY ALL
