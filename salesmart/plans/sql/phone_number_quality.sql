SELECT country_code, COUNT(*) AS users, COUNT(phone_number) AS with_phone,
       CAST(COUNT(phone_number) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS phone_share
FROM users GROUP BY country_code
