w AS (WITH {build_sales_wide_table}),
rows_of AS (SELECT CAST(year(sale_time) AS INTEGER) AS year, store_country, store_type, category, product_quantity, sales, user_uuid FROM w)
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(store_country) = 0 THEN 'store_country' END,
                 CASE WHEN GROUPING(store_type) = 0 THEN 'store_type' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END) AS grouped_by,
       year, store_country, store_type, category, COUNT(*) AS orders, CAST(COALESCE(SUM(product_quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38, 2)) AS total_sales, COUNT(DISTINCT user_uuid) AS buyers
FROM rows_of GROUP BY CUBE (year, store_country, store_type, category)
