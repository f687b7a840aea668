buyers AS (
    SELECT o.user_uuid, MAX(moment) AS last_sale, COUNT(*) AS orders,
           CAST(coalesce(SUM(product_quantity * p.product_price), 0) AS DECIMAL(38, 2)) AS total_sales
    FROM orders o LEFT JOIN prices p ON o.product_code = p.product_code LEFT JOIN dated d ON o.date_uuid = d.date_uuid
    WHERE o.user_uuid IS NOT NULL GROUP BY o.user_uuid HAVING MAX(moment) IS NOT NULL
)
SELECT user_uuid, last_sale, orders, total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
