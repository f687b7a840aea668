{year_month_sales}
SELECT year, month, total_sales, orders, units FROM ym
