{store_totals}
SELECT CAST(year(s.opening_date) AS INTEGER) AS opening_year, COUNT(*) AS stores,
       CAST(coalesce(SUM(st.orders), 0) AS BIGINT) AS orders, CAST(coalesce(SUM(st.total_sales), 0) AS DECIMAL(38, 2)) AS total_sales
FROM stores s LEFT JOIN st ON s.store_code = st.store_code
GROUP BY 1
