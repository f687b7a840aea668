SELECT product_quantity, COUNT(*) AS rows, CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM orders GROUP BY product_quantity
