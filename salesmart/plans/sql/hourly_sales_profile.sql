h AS (
    SELECT TRY_CAST(substr(d."timestamp", 1, 2) AS INTEGER) AS hour, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid LEFT JOIN prices p ON o.product_code = p.product_code
)
SELECT hour, COUNT(*) AS orders, CAST(SUM(sales) AS DECIMAL(38, 2)) AS total_sales,
       CAST(CAST(SUM(sales) AS DECIMAL(38, 2)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS average_sale
FROM h GROUP BY hour
