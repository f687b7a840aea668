x AS (
    SELECT s.store_type, o.date_uuid, o.product_quantity, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN stores s ON o.store_code = s.store_code LEFT JOIN prices p ON o.product_code = p.product_code
),
g AS (
    SELECT store_type, COUNT(DISTINCT date_uuid) AS orders, COUNT(*) AS lines, CAST(SUM(product_quantity) AS BIGINT) AS units,
           CAST(SUM(sales) AS DECIMAL(38, 2)) AS total_sales
    FROM x GROUP BY store_type
)
SELECT store_type, orders, lines, units, total_sales,
       CASE WHEN orders <> 0 THEN CAST(lines AS DOUBLE) / CAST(orders AS DOUBLE) END AS lines_per_order,
       CASE WHEN orders <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(orders AS DOUBLE) END AS average_basket
FROM g
