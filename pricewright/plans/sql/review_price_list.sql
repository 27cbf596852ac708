-- The usable prices in force beside the recommended ones.
-- uses: listed_pairs as pairs, searched_contexts
SELECT
    entry_id, customer_id, stockcode, offer AS list_price, offer_prob_success AS prob_success,
    offer_revenue AS listed_revenue, offer_prob_success < 0.2 AS at_risk, recommended_price, max_expected_revenue
FROM searched_contexts
WHERE offer >= 0
