c AS (
    SELECT 'date_uuid' AS column_name, o.date_uuid IS NULL AS is_null, o.date_uuid IN (SELECT date_uuid FROM dates) AS hit FROM orders o
    UNION ALL SELECT 'user_uuid', o.user_uuid IS NULL, o.user_uuid IN (SELECT user_uuid FROM users) FROM orders o
    UNION ALL SELECT 'card_number', o.card_number IS NULL, o.card_number IN (SELECT card_number FROM cards) FROM orders o
    UNION ALL SELECT 'store_code', o.store_code IS NULL, o.store_code IN (SELECT store_code FROM stores) FROM orders o
    UNION ALL SELECT 'product_code', o.product_code IS NULL, o.product_code IN (SELECT product_code FROM products) FROM orders o
)
SELECT column_name, COUNT(CASE WHEN is_null THEN 1 END) AS null_rows,
       COUNT(CASE WHEN NOT is_null AND coalesce(hit, false) THEN 1 END) AS matched_rows,
       COUNT(CASE WHEN NOT is_null AND NOT coalesce(hit, false) THEN 1 END) AS unmatched_rows,
       CAST(COUNT(CASE WHEN NOT is_null AND coalesce(hit, false) THEN 1 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS matched_share
FROM c GROUP BY column_name
