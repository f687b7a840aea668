{year_month_sales},
c AS (
    SELECT year, month,
           CAST(SUM(total_sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS ytd_sales,
           SUM(total_sales) OVER (PARTITION BY year) AS year_total
    FROM ym
)
SELECT year, month, ytd_sales,
       CASE WHEN CAST(year_total AS DOUBLE) <> 0 THEN CAST(ytd_sales AS DOUBLE) * 100.0 / CAST(year_total AS DOUBLE) END AS share_of_year
FROM c
