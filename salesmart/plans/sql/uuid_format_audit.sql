v AS (
    SELECT 'legacy_users' AS table_name, 'user_uuid' AS column_name, user_uuid AS v FROM legacy_users
    WHERE (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END) IS NULL
       OR NOT regexp_full_match(CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END, 'NULL|[A-Z0-9]{10}')
    UNION ALL SELECT 'orders_table', 'user_uuid', user_uuid FROM orders_table
    UNION ALL SELECT 'orders_table', 'date_uuid', date_uuid FROM orders_table
    UNION ALL SELECT 'date_details', 'date_uuid', date_uuid FROM (SELECT DISTINCT * FROM date_details WHERE time_period IN ('Evening', 'Morning', 'Midday', 'Late_Hours'))
    UNION ALL SELECT 'product_details', 'uuid', uuid FROM product_rows
)
SELECT table_name, column_name,
       COUNT(CASE WHEN regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 1 END) AS canonical,
       COUNT(CASE WHEN NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   AND regexp_full_match(regexp_replace(lower(v), '^\{(.*)\}$', '\1'), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 1 END) AS fixable,
       COUNT(CASE WHEN NOT regexp_full_match(regexp_replace(lower(v), '^\{(.*)\}$', '\1'), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 1 END) AS invalid,
       COUNT(CASE WHEN v IS NULL THEN 1 END) AS nulls
FROM v GROUP BY table_name, column_name
