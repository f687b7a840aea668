m AS (
    SELECT o.store_code, d.moment, o.product_quantity * p.product_price AS sales,
           LAG(d.moment) OVER (PARTITION BY o.store_code ORDER BY d.moment) AS before
    FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid LEFT JOIN prices p ON o.product_code = p.product_code
    WHERE o.store_code IS NOT NULL AND d.moment IS NOT NULL
),
numbered AS (
    SELECT *, SUM(CASE WHEN date_diff('second', before, moment) < 86400 THEN 0 ELSE 1 END)
              OVER (PARTITION BY store_code ORDER BY moment) AS spell
    FROM m
),
found AS (
    SELECT store_code, MIN(moment) AS spell_start, MAX(moment) AS spell_end, COUNT(*) AS orders,
           CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38, 2)) AS total_sales
    FROM numbered GROUP BY store_code, spell
)
SELECT *, date_diff('second', LAG(spell_end) OVER (PARTITION BY store_code ORDER BY spell_start), spell_start) AS break_seconds
FROM found
