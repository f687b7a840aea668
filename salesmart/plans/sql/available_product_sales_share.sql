g AS (
    SELECT p.still_available, COUNT(DISTINCT o.product_code) AS products, COUNT(*) AS orders,
           CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
    FROM orders o JOIN products p ON o.product_code = p.product_code GROUP BY p.still_available
)
SELECT still_available, products, orders, total_sales,
       CASE WHEN CAST(SUM(total_sales) OVER () AS DOUBLE) <> 0
            THEN CAST(total_sales AS DOUBLE) * 100.0 / CAST(SUM(total_sales) OVER () AS DOUBLE) END AS sales_share
FROM g
