t AS (
    SELECT o.product_code, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales,
           CAST(SUM(o.product_quantity) AS BIGINT) AS units
    FROM orders o JOIN products p ON o.product_code = p.product_code GROUP BY o.product_code
),
n AS (SELECT product_code, MIN(product_name) AS product_name, MIN(category) AS category FROM products GROUP BY product_code)
SELECT t.product_code, n.product_name, n.category, t.total_sales, t.units
FROM t LEFT JOIN n ON t.product_code = n.product_code
ORDER BY t.total_sales DESC NULLS LAST, t.product_code LIMIT 20
