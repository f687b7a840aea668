x AS (
    SELECT CAST(d.moment AS DATE) AS day, p.date_added, o.product_quantity, p.product_price
    FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid JOIN products p ON o.product_code = p.product_code
    WHERE d.moment IS NOT NULL AND p.date_added IS NOT NULL
),
a AS (
    SELECT *, year(day) - year(date_added)
              - CASE WHEN (month(day), day(day)) < (month(date_added), day(date_added)) THEN 1 ELSE 0 END AS years
    FROM x
)
SELECT CASE WHEN years < 0 THEN 'before_listing' WHEN years < 1 THEN 'under_1'
            WHEN years < 2 THEN '1_2' WHEN years < 5 THEN '2_5'
            WHEN years < 10 THEN '5_10' ELSE '10_plus' END AS listing_age,
       COUNT(*) AS orders, CAST(SUM(product_quantity) AS BIGINT) AS units,
       CAST(SUM(product_quantity * product_price) AS DECIMAL(38, 2)) AS total_sales
FROM a GROUP BY 1
