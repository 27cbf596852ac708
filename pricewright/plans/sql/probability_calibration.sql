-- Predicted against observed rates in the test year, in twenty bands.
-- uses: classifier_cases
SELECT
    model_name,
    least(floor(20 * score), 19)::INTEGER AS bucket,
    count(*) AS n_rows,
    avg(score) AS mean_probability,
    avg(outcome) AS observed_rate,
    avg((score - outcome) ** 2) AS brier_score
FROM classifier_cases
WHERE year = 2011
GROUP BY model_name, bucket
