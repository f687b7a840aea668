u AS (SELECT user_uuid, CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS buyer_country
      FROM users GROUP BY user_uuid),
c AS (SELECT card_number, CASE WHEN COUNT(card_provider) = COUNT(*) AND MIN(card_provider) = MAX(card_provider) THEN MIN(card_provider) END AS card_provider
      FROM cards GROUP BY card_number),
s AS (SELECT store_code, CASE WHEN COUNT(store_type) = COUNT(*) AND MIN(store_type) = MAX(store_type) THEN MIN(store_type) END AS store_type,
             CASE WHEN COUNT(locality) = COUNT(*) AND MIN(locality) = MAX(locality) THEN MIN(locality) END AS locality,
             CASE WHEN COUNT(country_code) = COUNT(*) AND MIN(country_code) = MAX(country_code) THEN MIN(country_code) END AS store_country
      FROM stores GROUP BY store_code),
p AS (SELECT product_code, CASE WHEN COUNT(product_name) = COUNT(*) AND MIN(product_name) = MAX(product_name) THEN MIN(product_name) END AS product_name,
             CASE WHEN COUNT(category) = COUNT(*) AND MIN(category) = MAX(category) THEN MIN(category) END AS category,
             CASE WHEN COUNT(product_price) = COUNT(*) AND MIN(product_price) = MAX(product_price) THEN MIN(product_price) END AS product_price
      FROM products GROUP BY product_code),
d AS (SELECT date_uuid, CASE WHEN COUNT(moment) = COUNT(*) AND MIN(moment) = MAX(moment) THEN MIN(moment) END AS sale_time
      FROM dated GROUP BY date_uuid)
SELECT o.date_uuid, sale_time, o.user_uuid, buyer_country, card_provider, o.store_code, store_type, locality, store_country,
       o.product_code, product_name, category, product_price, product_quantity,
       CAST(product_quantity * product_price AS DECIMAL(18, 2)) AS sales
FROM orders o LEFT JOIN u ON o.user_uuid = u.user_uuid LEFT JOIN c ON o.card_number = c.card_number
LEFT JOIN s ON o.store_code = s.store_code LEFT JOIN p ON o.product_code = p.product_code
LEFT JOIN d ON o.date_uuid = d.date_uuid
