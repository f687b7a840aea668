u AS (
    SELECT d.year, o.user_uuid, COUNT(*) AS n FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid
    WHERE o.user_uuid IS NOT NULL GROUP BY d.year, o.user_uuid
)
SELECT year, COUNT(*) AS buyers, COUNT(CASE WHEN n >= 2 THEN 1 END) AS repeat_buyers,
       CAST(COUNT(CASE WHEN n >= 2 THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS repeat_share
FROM u GROUP BY year
