sold AS (
    SELECT store_code, SUM(product_quantity * p.product_price) AS sales
    FROM orders JOIN prices p ON orders.product_code = p.product_code GROUP BY store_code
),
ranked AS (
    SELECT s.country_code, coalesce(sales, 0) AS sales,
           row_number() OVER (PARTITION BY s.country_code ORDER BY coalesce(sales, 0) DESC) AS place,
           CAST(ceil(COUNT(*) OVER (PARTITION BY s.country_code) / 10.0) AS BIGINT) AS top_stores
    FROM (SELECT DISTINCT country_code, store_code FROM stores WHERE store_code IS NOT NULL) s
    LEFT JOIN sold ON s.store_code = sold.store_code
)
SELECT country_code, COUNT(*) AS stores, MIN(top_stores) AS top_stores, CAST(SUM(sales) AS DECIMAL(38, 2)) AS total_sales,
       CAST(SUM(CASE WHEN place <= top_stores THEN sales ELSE 0 END) AS DECIMAL(38, 2)) AS top_sales,
       CASE WHEN SUM(sales) <> 0
            THEN CAST(SUM(CASE WHEN place <= top_stores THEN sales ELSE 0 END) AS DOUBLE) / CAST(SUM(sales) AS DOUBLE) END AS top_share
FROM ranked GROUP BY country_code
