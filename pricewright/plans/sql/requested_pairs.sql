-- Each request once, with its offered price if that is usable.
SELECT DISTINCT
    request_id, customer_id, stockcode,
    CASE WHEN isfinite(offered_price) AND offered_price >= 0 THEN offered_price END AS offer
FROM quote_requests
