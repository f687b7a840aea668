k AS (
    SELECT 'dim_users' AS table_name, user_uuid AS key_value,
           CASE WHEN length(first_name) > 255 THEN 1 ELSE 0 END + CASE WHEN length(last_name) > 255 THEN 1 ELSE 0 END AS wide FROM users
    UNION ALL SELECT 'dim_card_details', card_number, 0 FROM cards
    UNION ALL SELECT 'dim_store_details', store_code,
           CASE WHEN length(locality) > 255 THEN 1 ELSE 0 END + CASE WHEN length(store_type) > 255 THEN 1 ELSE 0 END + CASE WHEN length(continent) > 255 THEN 1 ELSE 0 END FROM stores
    UNION ALL SELECT 'dim_products', product_code, CASE WHEN length(weight_class) > 14 THEN 1 ELSE 0 END FROM products_banded
    UNION ALL SELECT 'dim_date_times', date_uuid, 0 FROM dates
),
g AS (SELECT table_name, key_value, COUNT(*) AS n, SUM(wide) AS wide FROM k GROUP BY table_name, key_value),
dims AS (
    SELECT table_name, SUM(n) AS row_count,
           SUM(CASE WHEN key_value IS NULL OR n > 1 THEN n ELSE 0 END) + SUM(wide) AS key_violations
    FROM g GROUP BY table_name
),
fk AS (
    SELECT (SELECT COUNT(*) FROM orders WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dates WHERE date_uuid IS NOT NULL))
         + (SELECT COUNT(*) FROM orders WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM users WHERE user_uuid IS NOT NULL))
         + (SELECT COUNT(*) FROM orders WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM cards WHERE card_number IS NOT NULL))
         + (SELECT COUNT(*) FROM orders WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM stores WHERE store_code IS NOT NULL))
         + (SELECT COUNT(*) FROM orders WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)) AS v
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(key_violations AS BIGINT) AS key_violations FROM dims
UNION ALL
SELECT 'orders_table', (SELECT COUNT(*) FROM orders), CAST((SELECT v FROM fk) AS BIGINT)
