-- The one answer to each request, with the verdict on its offered price.
-- uses: quote_requested_pairs
SELECT request_id, status, quote.recommended_price, quote.max_expected_revenue, offer_prob_success, offer_revenue
FROM quote_requested_pairs AS quote LEFT JOIN searched_contexts USING (request_id)
