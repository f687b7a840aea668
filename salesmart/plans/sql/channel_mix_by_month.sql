web AS (SELECT store_code, bool_or(coalesce(store_type = 'Web Portal', false)) AS is_web FROM stores WHERE store_code IS NOT NULL GROUP BY store_code),
x AS (
    SELECT d.year, d.month, coalesce(w.is_web, false) AS is_web, o.product_quantity * p.product_price AS sales
    FROM orders o JOIN dates d ON o.date_uuid = d.date_uuid JOIN products p ON o.product_code = p.product_code
    LEFT JOIN web w ON o.store_code = w.store_code
),
g AS (
    SELECT year, month,
           CAST(coalesce(SUM(CASE WHEN is_web THEN sales END), 0) AS DECIMAL(38, 2)) AS web_sales,
           CAST(coalesce(SUM(CASE WHEN NOT is_web THEN sales END), 0) AS DECIMAL(38, 2)) AS offline_sales
    FROM x GROUP BY year, month
)
SELECT year, month, web_sales, offline_sales,
       CASE WHEN CAST(web_sales + offline_sales AS DOUBLE) <> 0
            THEN CAST(web_sales AS DOUBLE) / CAST(web_sales + offline_sales AS DOUBLE) END AS web_share
FROM g
