places AS (
    SELECT store_code, CAST(MIN(longitude) AS DOUBLE) AS lon, CAST(MIN(latitude) AS DOUBLE) AS lat FROM stores
    WHERE store_code IS NOT NULL GROUP BY store_code
    HAVING COUNT(longitude) = COUNT(*) AND COUNT(latitude) = COUNT(*) AND MIN(longitude) = MAX(longitude) AND MIN(latitude) = MAX(latitude)
),
paid AS (
    SELECT DISTINCT o.card_number, o.store_code, d.moment, lon, lat
    FROM orders o JOIN dated d ON o.date_uuid = d.date_uuid JOIN places s ON o.store_code = s.store_code
    WHERE o.card_number IS NOT NULL AND d.moment IS NOT NULL
),
pairs AS (
    SELECT a.card_number, a.moment AS first_moment, a.store_code AS first_store_code, b.moment AS second_moment,
           b.store_code AS second_store_code,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                                         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km,
           date_diff('second', a.moment, b.moment) AS gap_seconds
    FROM paid a JOIN paid b ON a.card_number = b.card_number
         AND (a.moment < b.moment OR (a.moment = b.moment AND a.store_code < b.store_code))
)
SELECT * FROM pairs WHERE distance_km > gap_seconds * 900.0 / 3600
