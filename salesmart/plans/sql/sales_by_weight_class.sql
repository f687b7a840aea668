SELECT p.weight_class, COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM(o.product_quantity * p.weight) AS DECIMAL(38, 6)) AS total_kg,
       CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
FROM orders o JOIN products_banded p ON o.product_code = p.product_code
GROUP BY p.weight_class
