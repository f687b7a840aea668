f AS (
    SELECT 'date_uuid' AS column_name, date_uuid AS key_value FROM orders WHERE date_uuid NOT IN (SELECT date_uuid FROM dates WHERE date_uuid IS NOT NULL)
    UNION ALL SELECT 'user_uuid', user_uuid FROM orders WHERE user_uuid NOT IN (SELECT user_uuid FROM users WHERE user_uuid IS NOT NULL)
    UNION ALL SELECT 'card_number', card_number FROM orders WHERE card_number NOT IN (SELECT card_number FROM cards WHERE card_number IS NOT NULL)
    UNION ALL SELECT 'store_code', store_code FROM orders WHERE store_code NOT IN (SELECT store_code FROM stores WHERE store_code IS NOT NULL)
    UNION ALL SELECT 'product_code', product_code FROM orders WHERE product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)
)
SELECT column_name, key_value, COUNT(*) AS fact_rows FROM f WHERE key_value IS NOT NULL GROUP BY column_name, key_value
