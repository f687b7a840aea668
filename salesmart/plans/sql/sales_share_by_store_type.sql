sold AS (
    SELECT o.store_code, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN products p ON o.product_code = p.product_code
),
grand AS (SELECT SUM(sales) AS total FROM sold),
by_type AS (
    SELECT s.store_type, CAST(SUM(x.sales) AS DECIMAL(38, 2)) AS total_sales
    FROM sold x JOIN stores s ON x.store_code = s.store_code GROUP BY s.store_type
)
SELECT store_type, total_sales,
       CASE WHEN CAST(g.total AS DOUBLE) <> 0 THEN CAST(total_sales AS DOUBLE) * 100.0 / CAST(g.total AS DOUBLE) END AS percentage_total
FROM by_type, grand g
