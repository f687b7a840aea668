uc AS (
    SELECT user_uuid, CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS country_code
    FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid
),
b AS (SELECT DISTINCT user_uuid FROM orders WHERE user_uuid IS NOT NULL)
SELECT uc.country_code, COUNT(*) AS users, COUNT(CASE WHEN b.user_uuid IS NULL THEN 1 END) AS without_orders,
       CAST(COUNT(CASE WHEN b.user_uuid IS NULL THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS inactive_share
FROM uc LEFT JOIN b ON uc.user_uuid = b.user_uuid GROUP BY uc.country_code
