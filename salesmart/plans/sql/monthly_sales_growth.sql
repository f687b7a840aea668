{year_month_sales}
SELECT a.year, a.month, a.total_sales, b.total_sales AS previous_sales,
       CASE WHEN CAST(b.total_sales AS DOUBLE) <> 0
            THEN CAST(a.total_sales - b.total_sales AS DOUBLE) * 100.0 / CAST(b.total_sales AS DOUBLE) END AS growth_pct
FROM ym a LEFT JOIN ym b
  ON b.year = CASE WHEN a.month = 1 THEN a.year - 1 ELSE a.year END
 AND b.month = CASE WHEN a.month = 1 THEN 12 ELSE a.month - 1 END
