SELECT locality, COUNT(store_code) AS total_no_stores FROM stores GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7
