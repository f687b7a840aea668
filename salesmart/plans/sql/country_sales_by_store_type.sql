SELECT CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales, s.store_type, 'DE' AS country_code
FROM orders o JOIN stores s ON o.store_code = s.store_code JOIN products p ON o.product_code = p.product_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type
