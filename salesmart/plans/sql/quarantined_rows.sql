d AS (
    SELECT 'legacy_users' AS table_name, 'junk_country_code' AS reason, COUNT(*) AS n FROM legacy_users
    WHERE regexp_full_match(CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END, 'NULL|[A-Z0-9]{10}')
    UNION ALL
    SELECT 'card_details', 'unknown_provider', COUNT(*) FROM card_details
    WHERE NOT coalesce(card_provider IN ('Diners Club / Carte Blanche', 'American Express', 'JCB 16 digit', 'JCB 15 digit', 'Maestro',
                                         'Mastercard', 'Discover', 'VISA 19 digit', 'VISA 16 digit', 'VISA 13 digit'), false)
    UNION ALL
    SELECT 'card_details', 'duplicate', (SELECT COUNT(*) FROM card_rows) - (SELECT COUNT(*) FROM cards)
    UNION ALL
    SELECT 'store_details', 'junk_lat', COUNT(*) FROM store_details WHERE regexp_full_match(lat, 'NULL|[A-Z0-9]{10}')
    UNION ALL
    SELECT 'product_details', 'empty_row', COUNT(*) FROM product_details
    WHERE product_name IS NULL AND product_price IS NULL AND weight IS NULL AND category IS NULL AND EAN IS NULL
      AND date_added IS NULL AND uuid IS NULL AND removed IS NULL AND product_code IS NULL
    UNION ALL
    SELECT 'product_details', 'unknown_category', COUNT(*) FROM product_details
    WHERE NOT (product_name IS NULL AND product_price IS NULL AND weight IS NULL AND category IS NULL AND EAN IS NULL
               AND date_added IS NULL AND uuid IS NULL AND removed IS NULL AND product_code IS NULL)
      AND NOT coalesce(category IN ('toys-and-games', 'sports-and-leisure', 'pets', 'homeware', 'health-and-beauty', 'food-and-drink', 'diy'), false)
    UNION ALL
    SELECT 'date_details', 'unknown_time_period', COUNT(*) FROM date_details
    WHERE NOT coalesce(time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours'), false)
    UNION ALL
    SELECT 'date_details', 'duplicate',
           (SELECT COUNT(*) FROM date_details WHERE time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours')) - (SELECT COUNT(*) FROM dates)
)
SELECT table_name, reason, n AS dropped_rows FROM d WHERE n > 0
