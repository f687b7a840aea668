last_sales AS (
    SELECT o.user_uuid, MAX(d.moment) AS last_sale
    FROM orders o LEFT JOIN dated d ON o.date_uuid = d.date_uuid WHERE o.user_uuid IS NOT NULL GROUP BY o.user_uuid
),
expired AS (
    SELECT user_uuid FROM last_sales WHERE (SELECT MAX(last_sale) FROM last_sales) - last_sale > INTERVAL 3650 DAY
),
gone_cards AS (
    SELECT card_number FROM orders WHERE card_number IS NOT NULL GROUP BY card_number
    HAVING bool_and(user_uuid IS NOT NULL AND user_uuid IN (SELECT user_uuid FROM expired))
)
SELECT 'dim_users' AS table_name, COUNT(*) FILTER (NOT gone) AS kept_rows, COUNT(*) FILTER (gone) AS erased_rows, 0::BIGINT AS cleared_rows
FROM (SELECT user_uuid IS NOT NULL AND user_uuid IN (SELECT user_uuid FROM expired) AS gone FROM users)
UNION ALL
SELECT 'dim_card_details', COUNT(*) FILTER (NOT gone), COUNT(*) FILTER (gone), 0
FROM (SELECT card_number IS NOT NULL AND card_number IN (SELECT card_number FROM gone_cards) AS gone FROM cards)
UNION ALL
SELECT 'orders_table', COUNT(*), 0, COUNT(*) FILTER (user_uuid IS NOT NULL AND user_uuid IN (SELECT user_uuid FROM expired))
FROM orders
