ym AS (
    SELECT d.year, d.month, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales,
           COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units
    FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid JOIN products p ON o.product_code = p.product_code
    GROUP BY d.year, d.month
)
