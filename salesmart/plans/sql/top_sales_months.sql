SELECT CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales, d.month
FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid JOIN products p ON o.product_code = p.product_code
GROUP BY d.month ORDER BY total_sales DESC NULLS FIRST, d.month LIMIT 6
