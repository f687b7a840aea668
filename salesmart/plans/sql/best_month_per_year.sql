{year_month_sales},
best AS (SELECT year, MAX(total_sales) AS top FROM ym GROUP BY year)
SELECT ym.total_sales, ym.year, ym.month FROM ym JOIN best b ON ym.year IS NOT DISTINCT FROM b.year AND ym.total_sales = b.top
ORDER BY ym.total_sales DESC, ym.year, ym.month LIMIT 10
