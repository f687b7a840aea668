SELECT d.year, d.month, COUNT(DISTINCT o.user_uuid) AS buyers, COUNT(*) AS orders
FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid
WHERE o.user_uuid IS NOT NULL
GROUP BY d.year, d.month
