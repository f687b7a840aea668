{store_totals}
SELECT CAST(floor(s.latitude) AS INTEGER) AS cell_lat, CAST(floor(s.longitude) AS INTEGER) AS cell_lon, COUNT(*) AS stores,
       CAST(coalesce(SUM(st.orders), 0) AS BIGINT) AS orders, CAST(coalesce(SUM(st.total_sales), 0) AS DECIMAL(38, 2)) AS total_sales
FROM stores s LEFT JOIN st ON s.store_code = st.store_code
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
GROUP BY 1, 2
