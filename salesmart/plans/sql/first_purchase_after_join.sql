j AS (SELECT user_uuid, MIN(join_date) AS join_date FROM users WHERE user_uuid IS NOT NULL GROUP BY user_uuid),
f AS (
    SELECT o.user_uuid, MIN(d.moment) AS first_moment FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid
    WHERE d.moment IS NOT NULL AND o.user_uuid IS NOT NULL GROUP BY o.user_uuid
)
SELECT j.user_uuid, j.join_date, CAST(f.first_moment AS DATE) AS first_purchase_date,
       CAST(date_diff('day', j.join_date, CAST(f.first_moment AS DATE)) AS INTEGER) AS days_to_first_purchase
FROM j JOIN f ON j.user_uuid = f.user_uuid WHERE j.join_date IS NOT NULL
