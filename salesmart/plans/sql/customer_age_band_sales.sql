b AS (SELECT user_uuid, MIN(date_of_birth) AS dob FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid),
x AS (
    SELECT CAST(d.moment AS DATE) AS on_day, b.dob, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid JOIN b ON o.user_uuid = b.user_uuid
    LEFT JOIN prices p ON o.product_code = p.product_code
    WHERE d.moment IS NOT NULL AND b.dob IS NOT NULL
),
a AS (
    SELECT year(on_day) - year(dob)
           - CASE WHEN month(on_day) < month(dob) OR (month(on_day) = month(dob) AND day(on_day) < day(dob)) THEN 1 ELSE 0 END AS age,
           sales
    FROM x
)
SELECT CASE WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
            WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
       COUNT(*) AS orders, CAST(SUM(sales) AS DECIMAL(38, 2)) AS total_sales
FROM a GROUP BY 1
