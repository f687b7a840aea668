web AS (SELECT store_code, bool_or(coalesce(store_type = 'Web Portal', false)) AS is_web FROM stores WHERE store_code IS NOT NULL GROUP BY store_code)
SELECT p.category, CASE WHEN coalesce(w.is_web, false) THEN 'Web' ELSE 'Offline' END AS location,
       COUNT(*) AS orders, CAST(SUM(o.product_quantity) AS BIGINT) AS units,
       CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
FROM orders o JOIN products p ON o.product_code = p.product_code LEFT JOIN web w ON o.store_code = w.store_code
GROUP BY 1, 2
