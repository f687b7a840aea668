c AS (
    SELECT user_uuid, CAST(year(MIN(join_date)) AS INTEGER) AS join_year FROM users WHERE user_uuid IS NOT NULL
    GROUP BY user_uuid HAVING MIN(join_date) IS NOT NULL
),
u AS (
    SELECT o.user_uuid, COUNT(*) AS orders, SUM(o.product_quantity * p.product_price) AS sales
    FROM orders o LEFT JOIN prices p ON o.product_code = p.product_code WHERE o.user_uuid IS NOT NULL GROUP BY o.user_uuid
)
SELECT c.join_year, COUNT(*) AS users, COUNT(u.user_uuid) AS buyers, CAST(coalesce(SUM(u.orders), 0) AS BIGINT) AS orders,
       CAST(SUM(u.sales) AS DECIMAL(38, 2)) AS total_sales
FROM c LEFT JOIN u ON c.user_uuid = u.user_uuid GROUP BY c.join_year
