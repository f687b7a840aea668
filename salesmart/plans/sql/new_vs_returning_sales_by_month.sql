t AS (
    SELECT o.user_uuid, d.year, d.month, d.moment, o.product_code, o.product_quantity
    FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid
    WHERE o.user_uuid IS NOT NULL AND d.moment IS NOT NULL
),
f AS (SELECT user_uuid, MIN(moment) AS first_moment FROM t GROUP BY user_uuid),
m AS (
    SELECT t.*, year(f.first_moment) = t.year AND month(f.first_moment) = t.month AS is_new,
           t.product_quantity * p.product_price AS sales
    FROM t JOIN f ON t.user_uuid = f.user_uuid LEFT JOIN prices p ON t.product_code = p.product_code
)
SELECT year, month,
       COUNT(DISTINCT CASE WHEN is_new THEN user_uuid END) AS new_buyers,
       COUNT(DISTINCT CASE WHEN NOT is_new THEN user_uuid END) AS returning_buyers,
       CAST(coalesce(SUM(CASE WHEN is_new THEN sales END), 0) AS DECIMAL(38, 2)) AS new_sales,
       CAST(coalesce(SUM(CASE WHEN NOT is_new THEN sales END), 0) AS DECIMAL(38, 2)) AS returning_sales
FROM m GROUP BY year, month
