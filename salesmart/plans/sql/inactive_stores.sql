m AS (SELECT o.store_code, d.moment FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid WHERE d.moment IS NOT NULL),
latest AS (SELECT MAX(moment) AS latest FROM m),
last_sale AS (SELECT store_code, MAX(moment) AS last_sale FROM m WHERE store_code IS NOT NULL GROUP BY store_code)
SELECT s.store_code, s.store_type, s.country_code, l.last_sale,
       CAST(floor(date_diff('second', l.last_sale, x.latest) / 86400) AS INTEGER) AS idle_days
FROM stores s LEFT JOIN last_sale l ON s.store_code = l.store_code, latest x
WHERE l.last_sale IS NULL OR date_diff('second', l.last_sale, x.latest) > 31536000
