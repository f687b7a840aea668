u AS (
    SELECT * FROM legacy_users
    WHERE (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END) IS NULL
       OR NOT regexp_full_match(CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END, 'NULL|[A-Z0-9]{10}')
),
c AS (SELECT * FROM card_details WHERE card_provider IN ('Diners Club / Carte Blanche', 'American Express', 'JCB 16 digit', 'JCB 15 digit', 'Maestro', 'Mastercard', 'Discover', 'VISA 19 digit', 'VISA 16 digit', 'VISA 13 digit')),
s AS (SELECT * FROM store_details WHERE lat IS NULL OR NOT regexp_full_match(lat, 'NULL|[A-Z0-9]{10}')),
dd AS (SELECT * FROM date_details WHERE time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours')),
bad AS (
    SELECT 'legacy_users' AS table_name, 'date_of_birth' AS column_name, date_of_birth AS raw_value FROM u
    WHERE date_of_birth IS NOT NULL AND try_strptime(date_of_birth, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) IS NULL
    UNION ALL SELECT 'legacy_users', 'join_date', join_date FROM u
    WHERE join_date IS NOT NULL AND try_strptime(join_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) IS NULL
    UNION ALL SELECT 'card_details', 'date_payment_confirmed', date_payment_confirmed FROM c
    WHERE date_payment_confirmed IS NOT NULL AND try_strptime(date_payment_confirmed, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) IS NULL
    UNION ALL SELECT 'store_details', 'opening_date', opening_date FROM s
    WHERE opening_date IS NOT NULL AND try_strptime(opening_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) IS NULL
    UNION ALL SELECT 'store_details', 'staff_numbers', staff_numbers FROM s
    WHERE staff_numbers IS NOT NULL AND TRY_CAST(regexp_replace(staff_numbers, '[A-Za-z]', '', 'g') AS SMALLINT) IS NULL
    UNION ALL SELECT 'product_details', 'date_added', date_added FROM product_rows
    WHERE date_added IS NOT NULL AND try_strptime(date_added, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%d %B %Y']) IS NULL
    UNION ALL SELECT 'product_details', 'product_price', product_price FROM product_rows
    WHERE product_price IS NOT NULL AND TRY_CAST(replace(product_price, '£', '') AS DECIMAL(12, 2)) IS NULL
    UNION ALL SELECT 'product_details', 'weight', weight FROM product_rows
    WHERE weight IS NOT NULL AND (NOT regexp_full_match(weight, '(?:(\d+) x )?(\d*\.?\d+) *([a-z]*)[ .]*')
                                  OR w.unit NOT IN ('', 'kg', 'g', 'ml', 'oz'))
    UNION ALL SELECT 'date_details', 'day', day FROM dd WHERE day IS NOT NULL AND TRY_CAST(day AS INTEGER) IS NULL
    UNION ALL SELECT 'date_details', 'month', month FROM dd WHERE month IS NOT NULL AND TRY_CAST(month AS INTEGER) IS NULL
    UNION ALL SELECT 'date_details', 'year', year FROM dd WHERE year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL
)
SELECT table_name, column_name, raw_value, COUNT(*) AS rows FROM bad GROUP BY ALL
