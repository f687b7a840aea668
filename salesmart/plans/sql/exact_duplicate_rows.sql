g AS (
    SELECT 'legacy_users' AS table_name, COUNT(*) AS n FROM legacy_users t GROUP BY t
    UNION ALL SELECT 'card_details', COUNT(*) FROM card_details t GROUP BY t
    UNION ALL SELECT 'store_details', COUNT(*) FROM store_details t GROUP BY t
    UNION ALL SELECT 'product_details', COUNT(*) FROM product_details t GROUP BY t
    UNION ALL SELECT 'orders_table', COUNT(*) FROM orders_table t GROUP BY t
    UNION ALL SELECT 'date_details', COUNT(*) FROM date_details t GROUP BY t
),
t AS (SELECT * FROM (VALUES ('legacy_users'), ('card_details'), ('store_details'), ('product_details'), ('orders_table'), ('date_details')) v(table_name))
SELECT t.table_name, COUNT(g.n) AS repeated_rows, CAST(coalesce(SUM(g.n - 1), 0) AS BIGINT) AS extra_copies
FROM t LEFT JOIN (SELECT * FROM g WHERE n > 1) g ON t.table_name = g.table_name GROUP BY t.table_name
