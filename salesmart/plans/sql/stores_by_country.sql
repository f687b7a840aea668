SELECT country_code, COUNT(store_code) AS total_no_stores FROM stores GROUP BY country_code
