SELECT CAST(d.moment AS DATE) AS sale_date, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales,
       COUNT(*) AS orders
FROM orders o JOIN (SELECT date_uuid, try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS moment FROM dates) d
     ON o.date_uuid = d.date_uuid
JOIN products p ON o.product_code = p.product_code
WHERE d.moment IS NOT NULL
GROUP BY 1
