st AS (
    SELECT o.store_code, COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
           CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
    FROM orders o LEFT JOIN prices p
         ON o.product_code = p.product_code
    GROUP BY o.store_code
),
store_info AS (
    SELECT store_code, MIN({'t': store_type, 'c': country_code}) AS s FROM stores WHERE store_code IS NOT NULL GROUP BY store_code
)
