{year_month_sales},
best AS (SELECT DISTINCT MAX(total_sales) AS top FROM ym GROUP BY year)
SELECT total_sales, year, month FROM ym WHERE total_sales IN (SELECT top FROM best WHERE top IS NOT NULL)
ORDER BY total_sales DESC, year, month LIMIT 10
