SELECT c.card_provider, COUNT(*) AS orders, COUNT(CASE WHEN c.valid_card_number THEN 1 END) AS valid_orders,
       CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
FROM orders o JOIN cards c ON o.card_number = c.card_number
LEFT JOIN prices p ON o.product_code = p.product_code
GROUP BY c.card_provider
