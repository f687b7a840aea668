{store_totals},
r AS (
    SELECT i.s.c AS country_code, st.store_code, st.total_sales,
           ROW_NUMBER() OVER (PARTITION BY i.s.c ORDER BY st.total_sales DESC NULLS LAST, st.store_code) AS sales_rank
    FROM st JOIN store_info i ON st.store_code = i.store_code WHERE i.s.c IS NOT NULL
)
SELECT country_code, store_code, total_sales, CAST(sales_rank AS INTEGER) AS sales_rank FROM r WHERE sales_rank <= 5
