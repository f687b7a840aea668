{year_month_sales}
SELECT total_sales, year, month FROM ym ORDER BY total_sales DESC NULLS FIRST, year, month LIMIT 10
