k AS (
    SELECT 'dim_users' AS table_name, user_uuid AS key_value FROM users
    UNION ALL SELECT 'dim_card_details', card_number FROM cards
    UNION ALL SELECT 'dim_store_details', store_code FROM stores
    UNION ALL SELECT 'dim_products', product_code FROM products
    UNION ALL SELECT 'dim_date_times', date_uuid FROM dates
)
SELECT table_name, key_value, CASE WHEN key_value IS NOT NULL THEN 'repeated' END AS reason, COUNT(*) AS occurrences
FROM k GROUP BY table_name, key_value HAVING key_value IS NULL OR COUNT(*) > 1
