uc AS (
    SELECT user_uuid, CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS buyer_country
    FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid
)
SELECT s.country_code AS store_country, uc.buyer_country, COUNT(*) AS orders,
       CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
FROM orders o JOIN stores s ON o.store_code = s.store_code LEFT JOIN uc ON o.user_uuid = uc.user_uuid
LEFT JOIN prices p ON o.product_code = p.product_code
GROUP BY 1, 2
