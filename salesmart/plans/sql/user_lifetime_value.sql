uc AS (
    SELECT user_uuid, CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS country_code
    FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid
),
x AS (
    SELECT o.user_uuid, o.product_quantity * p.product_price AS sales, d.moment
    FROM orders o LEFT JOIN prices p ON o.product_code = p.product_code LEFT JOIN dated d ON o.date_uuid = d.date_uuid
    WHERE o.user_uuid IS NOT NULL
)
SELECT x.user_uuid, uc.country_code, COUNT(*) AS orders, CAST(coalesce(SUM(sales), 0) AS DECIMAL(38, 2)) AS total_sales,
       MIN(moment) AS first_sale, MAX(moment) AS last_sale
FROM x LEFT JOIN uc ON x.user_uuid = uc.user_uuid
GROUP BY x.user_uuid, uc.country_code
