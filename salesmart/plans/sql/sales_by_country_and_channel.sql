SELECT s.country_code, CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location,
       COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
FROM orders o JOIN stores s ON o.store_code = s.store_code
LEFT JOIN prices p ON o.product_code = p.product_code
GROUP BY 1, 2
