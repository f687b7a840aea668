uc AS (
    SELECT user_uuid, CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS country_code
    FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid
),
t AS (
    SELECT o.user_uuid, d.moment FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid
    WHERE o.user_uuid IS NOT NULL AND d.moment IS NOT NULL
),
g AS (
    SELECT user_uuid, date_diff('second', moment, LEAD(moment) OVER (PARTITION BY user_uuid ORDER BY moment)) AS gap FROM t
)
SELECT uc.country_code, COUNT(DISTINCT g.user_uuid) AS users, AVG(g.gap) / 86400.0 AS mean_days_between
FROM g LEFT JOIN uc ON g.user_uuid = uc.user_uuid
WHERE g.gap IS NOT NULL
GROUP BY uc.country_code
