vals AS (
    SELECT 'legacy_users' AS table_name, 'user_uuid' AS column_name, user_uuid AS raw_value FROM legacy_users
    WHERE country_code IS NULL OR country_code = 'GGB' OR NOT regexp_full_match(country_code, 'NULL|[A-Z0-9]{10}')
    UNION ALL SELECT 'orders_table', 'user_uuid', user_uuid FROM orders_table
    UNION ALL SELECT 'orders_table', 'date_uuid', date_uuid FROM orders_table
    UNION ALL SELECT 'date_details', 'date_uuid', date_uuid FROM date_details
    WHERE time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours')
    UNION ALL SELECT 'product_details', 'uuid', uuid FROM product_rows
),
forms AS (
    SELECT *, CASE WHEN regexp_full_match(CASE WHEN raw_value LIKE '{%}' THEN raw_value[2:-2] ELSE raw_value END,
                                          '[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}')
                   THEN CAST(CAST(regexp_replace(raw_value, '[^0-9a-fA-F]', '', 'g') AS UUID) AS VARCHAR) END AS canonical_value
    FROM vals WHERE raw_value IS NOT NULL
)
SELECT table_name, column_name, raw_value, canonical_value, COUNT(*) AS rows
FROM forms WHERE canonical_value IS DISTINCT FROM raw_value GROUP BY ALL
