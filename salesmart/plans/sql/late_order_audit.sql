f AS (SELECT DISTINCT index, lower(date_uuid) AS date_uuid FROM orders_table),
t AS (SELECT f.index, f.date_uuid, d.moment FROM f JOIN dated d ON f.date_uuid = d.date_uuid WHERE d.moment IS NOT NULL),
p AS (SELECT *, MAX(moment) OVER (ORDER BY index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM t)
SELECT index, date_uuid, moment, date_diff('second', moment, newest_before) AS lateness_seconds
FROM p WHERE date_diff('second', moment, newest_before) > 86400
