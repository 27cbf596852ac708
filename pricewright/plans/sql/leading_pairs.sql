-- Each leading customer with each leading product.
-- uses: top_customers, top_products
SELECT customer_id, stockcode, NULL::DOUBLE AS offer FROM top_customers, top_products
