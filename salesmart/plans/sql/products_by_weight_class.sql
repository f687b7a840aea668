SELECT category, weight_class, COUNT(*) AS products, COUNT(CASE WHEN still_available THEN 1 END) AS available,
       CASE WHEN COUNT(product_price) <> 0 THEN CAST(SUM(product_price) AS DOUBLE) / CAST(COUNT(product_price) AS DOUBLE) END AS average_price, MAX(weight) AS max_weight
FROM products_banded GROUP BY category, weight_class
