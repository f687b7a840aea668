t AS (
    SELECT p.category, o.product_code, CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38, 2)) AS total_sales
    FROM orders o JOIN products p ON o.product_code = p.product_code GROUP BY p.category, o.product_code
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_code) AS sales_rank FROM t)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_code, total_sales FROM r WHERE sales_rank <= 3
