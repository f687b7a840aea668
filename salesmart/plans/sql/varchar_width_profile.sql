SELECT 'dim_users' AS table_name, 'first_name' AS column_name, CAST(MAX(length("first_name")) AS INTEGER) AS max_length, CAST(255 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("first_name") > 255 THEN 1 END) AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'last_name' AS column_name, CAST(MAX(length("last_name")) AS INTEGER) AS max_length, CAST(255 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("last_name") > 255 THEN 1 END) AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'company' AS column_name, CAST(MAX(length("company")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'email_address' AS column_name, CAST(MAX(length("email_address")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'address' AS column_name, CAST(MAX(length("address")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'country' AS column_name, CAST(MAX(length("country")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'country_code' AS column_name, CAST(MAX(length("country_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'phone_number' AS column_name, CAST(MAX(length("phone_number")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_users' AS table_name, 'user_uuid' AS column_name, CAST(MAX(length("user_uuid")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM users
UNION ALL
SELECT 'dim_card_details' AS table_name, 'card_number' AS column_name, CAST(MAX(length("card_number")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM cards
UNION ALL
SELECT 'dim_card_details' AS table_name, 'expiry_date' AS column_name, CAST(MAX(length("expiry_date")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM cards
UNION ALL
SELECT 'dim_card_details' AS table_name, 'card_provider' AS column_name, CAST(MAX(length("card_provider")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM cards
UNION ALL
SELECT 'dim_store_details' AS table_name, 'address' AS column_name, CAST(MAX(length("address")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_store_details' AS table_name, 'locality' AS column_name, CAST(MAX(length("locality")) AS INTEGER) AS max_length, CAST(255 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("locality") > 255 THEN 1 END) AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_code' AS column_name, CAST(MAX(length("store_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_type' AS column_name, CAST(MAX(length("store_type")) AS INTEGER) AS max_length, CAST(255 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("store_type") > 255 THEN 1 END) AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_store_details' AS table_name, 'country_code' AS column_name, CAST(MAX(length("country_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_store_details' AS table_name, 'continent' AS column_name, CAST(MAX(length("continent")) AS INTEGER) AS max_length, CAST(255 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("continent") > 255 THEN 1 END) AS BIGINT) AS over_limit FROM stores
UNION ALL
SELECT 'dim_products' AS table_name, 'product_name' AS column_name, CAST(MAX(length("product_name")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, CAST(MAX(length("category")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'dim_products' AS table_name, 'EAN' AS column_name, CAST(MAX(length("EAN")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'dim_products' AS table_name, 'uuid' AS column_name, CAST(MAX(length("uuid")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'dim_products' AS table_name, 'product_code' AS column_name, CAST(MAX(length("product_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'dim_products' AS table_name, 'weight_class' AS column_name, CAST(MAX(length("weight_class")) AS INTEGER) AS max_length, CAST(14 AS INTEGER) AS declared_limit, CAST(COUNT(CASE WHEN length("weight_class") > 14 THEN 1 END) AS BIGINT) AS over_limit FROM products_banded
UNION ALL
SELECT 'orders_table' AS table_name, 'date_uuid' AS column_name, CAST(MAX(length("date_uuid")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM orders
UNION ALL
SELECT 'orders_table' AS table_name, 'user_uuid' AS column_name, CAST(MAX(length("user_uuid")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM orders
UNION ALL
SELECT 'orders_table' AS table_name, 'card_number' AS column_name, CAST(MAX(length("card_number")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM orders
UNION ALL
SELECT 'orders_table' AS table_name, 'store_code' AS column_name, CAST(MAX(length("store_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM orders
UNION ALL
SELECT 'orders_table' AS table_name, 'product_code' AS column_name, CAST(MAX(length("product_code")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM orders
UNION ALL
SELECT 'dim_date_times' AS table_name, 'timestamp' AS column_name, CAST(MAX(length("timestamp")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM dates
UNION ALL
SELECT 'dim_date_times' AS table_name, 'time_period' AS column_name, CAST(MAX(length("time_period")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM dates
UNION ALL
SELECT 'dim_date_times' AS table_name, 'date_uuid' AS column_name, CAST(MAX(length("date_uuid")) AS INTEGER) AS max_length, CAST(NULL AS INTEGER) AS declared_limit, CAST(0 AS BIGINT) AS over_limit FROM dates
