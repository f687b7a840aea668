SELECT 'dim_users' AS table_name, COUNT(DISTINCT user_uuid) AS published_rows, COUNT(*) - COUNT(DISTINCT user_uuid) AS set_aside_rows FROM users
UNION ALL SELECT 'dim_card_details' AS table_name, COUNT(DISTINCT card_number) AS published_rows, COUNT(*) - COUNT(DISTINCT card_number) AS set_aside_rows FROM cards
UNION ALL SELECT 'dim_store_details' AS table_name, COUNT(DISTINCT store_code) AS published_rows, COUNT(*) - COUNT(DISTINCT store_code) AS set_aside_rows FROM stores
UNION ALL SELECT 'dim_products' AS table_name, COUNT(DISTINCT product_code) AS published_rows, COUNT(*) - COUNT(DISTINCT product_code) AS set_aside_rows FROM products
UNION ALL SELECT 'dim_date_times' AS table_name, COUNT(DISTINCT date_uuid) AS published_rows, COUNT(*) - COUNT(DISTINCT date_uuid) AS set_aside_rows FROM dates
UNION ALL SELECT 'orders_table', COUNT(*) FILTER (NOT bad), COUNT(*) FILTER (bad) FROM (
    SELECT (date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dates WHERE date_uuid IS NOT NULL))
       OR (user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM users WHERE user_uuid IS NOT NULL))
       OR (card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM cards WHERE card_number IS NOT NULL))
       OR (store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM stores WHERE store_code IS NOT NULL))
       OR (product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)) AS bad FROM orders)
