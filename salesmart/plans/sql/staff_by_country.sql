SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code FROM stores GROUP BY country_code
