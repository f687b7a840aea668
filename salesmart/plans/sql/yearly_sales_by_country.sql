y AS (
    SELECT s.country_code, d.year, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
    FROM orders o JOIN stores s ON o.store_code = s.store_code JOIN dates d ON o.date_uuid = d.date_uuid
    LEFT JOIN products p ON o.product_code = p.product_code
    GROUP BY s.country_code, d.year
)
SELECT a.country_code, a.year, a.total_sales, b.total_sales AS previous_sales,
       CASE WHEN CAST(b.total_sales AS DOUBLE) <> 0
            THEN CAST(a.total_sales - b.total_sales AS DOUBLE) * 100.0 / CAST(b.total_sales AS DOUBLE) END AS growth_pct
FROM y a LEFT JOIN y b ON a.country_code IS NOT DISTINCT FROM b.country_code AND b.year = a.year - 1
