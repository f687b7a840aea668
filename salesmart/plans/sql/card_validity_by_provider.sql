SELECT card_provider, COUNT(*) AS cards, COUNT(CASE WHEN valid_card_number THEN 1 END) AS luhn_valid,
       COUNT(CASE WHEN valid_card_number AND NOT ends_with(card_number, '0') THEN 1 END) AS reference_valid
FROM cards GROUP BY card_provider
