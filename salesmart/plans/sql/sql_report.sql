SELECT u.country_code, c.card_provider, COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units
FROM orders o JOIN users u ON o.user_uuid = u.user_uuid JOIN cards c ON o.card_number = c.card_number
GROUP BY u.country_code, c.card_provider
