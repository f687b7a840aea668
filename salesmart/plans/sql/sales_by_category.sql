SELECT d.year, p.category, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales,
       CAST(SUM(o.product_quantity) AS BIGINT) AS units, COUNT(DISTINCT o.product_code) AS products
FROM orders o JOIN products p ON o.product_code = p.product_code JOIN dates d ON o.date_uuid = d.date_uuid
GROUP BY d.year, p.category
