x AS (
    SELECT d.year, o.valid_card_number, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid
    LEFT JOIN prices p ON o.product_code = p.product_code
)
SELECT year, COUNT(*) AS orders, COUNT(CASE WHEN valid_card_number = false THEN 1 END) AS invalid_orders,
       CAST(SUM(CASE WHEN valid_card_number = false THEN sales END) AS DECIMAL(38, 2)) AS invalid_sales,
       CAST(COUNT(CASE WHEN valid_card_number = false THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS invalid_share
FROM x GROUP BY year
