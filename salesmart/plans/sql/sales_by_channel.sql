SELECT COUNT(o.date_uuid) AS number_of_sales, CAST(SUM(o.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
FROM orders o JOIN stores s ON o.store_code = s.store_code
GROUP BY 3
