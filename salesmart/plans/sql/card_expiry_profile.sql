SELECT card_provider,
       CASE WHEN regexp_full_match(expiry_date, '\d{2}/\d{2}') THEN 2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER) END AS expiry_year,
       COUNT(*) AS cards, COUNT(CASE WHEN valid_card_number THEN 1 END) AS luhn_valid
FROM cards GROUP BY 1, 2
