{store_totals}
SELECT st.store_code, i.s.t AS store_type, i.s.c AS country_code, st.total_sales, st.orders, st.units
FROM st LEFT JOIN store_info i ON st.store_code = i.store_code WHERE st.store_code IS NOT NULL
