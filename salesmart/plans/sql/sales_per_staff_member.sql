{store_totals}
SELECT s.store_code, s.store_type, s.country_code, s.staff_numbers,
       CAST(coalesce(st.total_sales, 0) AS DECIMAL(38, 2)) AS total_sales,
       CASE WHEN CAST(s.staff_numbers AS DOUBLE) <> 0
            THEN CAST(CAST(coalesce(st.total_sales, 0) AS DECIMAL(38, 2)) AS DOUBLE) / CAST(s.staff_numbers AS DOUBLE) END AS sales_per_staff
FROM stores s LEFT JOIN st ON s.store_code = st.store_code
