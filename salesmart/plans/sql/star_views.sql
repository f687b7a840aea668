-- The six cleaned tables of the star, as DuckDB common table expressions over the raw
-- tables (legacy_users, card_details, store_details, product_details, orders_table,
-- date_details). Used to state independently what each report returns.
users AS (
    SELECT first_name, last_name,
           CAST(try_strptime(date_of_birth, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) AS DATE) AS date_of_birth,
           company, email_address,
           replace(address, chr(10), ', ') AS address,
           country,
           CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END AS country_code,
           -- Brackets in pairs; then prefix, digit groups and extension.
           CASE WHEN regexp_full_match(phone_number, '[^()]*(?:\([^()]*\)[^()]*)*')
                 AND regexp_full_match(phone_number, '(?:\(?0\(?|(?:\+44|0044|01144)[ -]?(?:\(0\)[ -]?)?\(?)(?:\d{5}\)?[ -]?\d{4}|\d{5}\)?[ -]?\d{5}|\d{4}\)?[ -]?\d{5}|\d{4}\)?[ -]?\d{3}[ -]?\d{3}|\d{3}\)?[ -]?\d{3}[ -]?\d{3}|\d{3}\)?[ -]?\d{3}[ -]?\d{4}|\d{2}\)?[ -]?\d{4}[ -]?\d{4})(?:[ -]?(?:x|ext\.?|#)\d{3,4})?')
                THEN regexp_replace(regexp_replace(replace(phone_number, '(0)', ''), '\+4[49]', '0', 'g'), '[() -]', '', 'g')
           END AS phone_number,
           CAST(try_strptime(join_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) AS DATE) AS join_date,
           lower(user_uuid) AS user_uuid
    FROM legacy_users
    WHERE (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END) IS NULL
       OR NOT regexp_full_match(CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END, 'NULL|[A-Z0-9]{10}')
),
card_rows AS (
    SELECT replace(card_number, '?', '') AS card_number, expiry_date, card_provider,
           CAST(try_strptime(date_payment_confirmed, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) AS DATE) AS date_payment_confirmed
    FROM card_details
    WHERE card_provider IN ('Diners Club / Carte Blanche', 'American Express', 'JCB 16 digit', 'JCB 15 digit', 'Maestro',
                            'Mastercard', 'Discover', 'VISA 19 digit', 'VISA 16 digit', 'VISA 13 digit')
),
cards AS (
    SELECT DISTINCT card_number,
           regexp_full_match(card_number, '[0-9]+') AND list_sum(list_transform(range(length(card_number)), lambda i:
               CASE WHEN i % 2 = 1
                    THEN (CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) * 2) - CASE WHEN CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) >= 5 THEN 9 ELSE 0 END
                    ELSE CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) END)) % 10 = 0 AS valid_card_number,
           expiry_date, card_provider, date_payment_confirmed
    FROM card_rows
),
stores AS (
    SELECT replace(address, chr(10), ', ') AS address,
           CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(longitude AS FLOAT) END AS longitude,
           CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(latitude AS FLOAT) END AS latitude,
           locality, store_code,
           CAST(regexp_replace(staff_numbers, '[A-Za-z]', '', 'g') AS SMALLINT) AS staff_numbers,
           CAST(try_strptime(opening_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) AS DATE) AS opening_date,
           store_type, country_code,
           CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America' ELSE continent END AS continent
    FROM store_details
    WHERE lat IS NULL OR NOT regexp_full_match(lat, 'NULL|[A-Z0-9]{10}')
),
product_rows AS (
    SELECT *,
           regexp_extract(weight, '^(?:(\d+) x )?(\d*\.?\d+) *([a-z]*)[ .]*$', ['n', 'amount', 'unit']) AS w
    FROM product_details
    WHERE category IN ('toys-and-games', 'sports-and-leisure', 'pets', 'homeware', 'health-and-beauty', 'food-and-drink', 'diy')
),
products AS (
    SELECT product_name,
           CAST(replace(product_price, '£', '') AS DECIMAL(12, 2)) AS product_price,
           CAST(CAST(coalesce(nullif(w.n, ''), '1') AS DECIMAL(10, 0)) * CAST(w.amount AS DECIMAL(18, 6))
                * CASE w.unit WHEN '' THEN 1 WHEN 'kg' THEN 1 WHEN 'g' THEN 0.001 WHEN 'ml' THEN 0.001 WHEN 'oz' THEN 0.0283 END
                AS DECIMAL(18, 6)) AS weight,
           category, EAN,
           CAST(try_strptime(date_added, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) AS DATE) AS date_added,
           uuid,
           removed = 'Still_avaliable' AS still_available,
           product_code
    FROM product_rows
),
products_banded AS (
    SELECT *, CASE WHEN weight < 2 THEN 'Light' WHEN weight < 40 THEN 'Mid_Sized' WHEN weight < 140 THEN 'Heavy'
                   WHEN weight IS NOT NULL THEN 'Truck_Required' END AS weight_class
    FROM products
),
orders AS (
    SELECT lower(date_uuid) AS date_uuid, lower(user_uuid) AS user_uuid, card_number,
           CASE WHEN card_number IS NOT NULL THEN
               regexp_full_match(card_number, '[0-9]+') AND list_sum(list_transform(range(length(card_number)), lambda i:
                   CASE WHEN i % 2 = 1
                        THEN (CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) * 2) - CASE WHEN CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) >= 5 THEN 9 ELSE 0 END
                        ELSE CAST(substr(reverse(card_number), i + 1, 1) AS INTEGER) END)) % 10 = 0
           END AS valid_card_number,
           store_code, product_code, CAST(product_quantity AS SMALLINT) AS product_quantity
    FROM orders_table
),
dates AS (
    SELECT DISTINCT "timestamp", CAST(month AS INTEGER) AS month, CAST(year AS INTEGER) AS year, CAST(day AS INTEGER) AS day,
           time_period, lower(date_uuid) AS date_uuid
    FROM date_details
    WHERE time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours')
),
dated AS (
    SELECT *, try_strptime(printf('%04d-%02d-%02d %s', year, month, day, "timestamp"), '%Y-%m-%d %H:%M:%S') AS moment
    FROM dates
),
prices AS (
    SELECT product_code, SUM(product_price) AS product_price FROM products WHERE product_code IS NOT NULL GROUP BY product_code
)
