SELECT COUNT(*) AS number_stores FROM store_details
