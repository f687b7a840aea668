f AS (SELECT DISTINCT index, lower(date_uuid) AS date_uuid, store_code FROM orders_table),
t AS (SELECT f.index, f.store_code, d.moment FROM f JOIN dated d ON f.date_uuid = d.date_uuid WHERE d.moment IS NOT NULL),
p AS (SELECT *, MAX(moment) OVER (ORDER BY index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM t),
l AS (SELECT store_code, date_diff('second', moment, newest_before) AS lateness FROM p WHERE date_diff('second', moment, newest_before) > 86400)
SELECT store_code, COUNT(*) AS late_orders, CAST(SUM(lateness) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean_lateness_seconds,
       MAX(lateness) AS max_lateness_seconds
FROM l GROUP BY store_code
