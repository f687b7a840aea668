bought AS (SELECT DISTINCT user_uuid, product_code FROM orders WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
buyers AS (SELECT product_code, COUNT(*) AS n FROM bought GROUP BY product_code),
pairs AS (
    SELECT a.product_code, b.product_code AS other_product_code, COUNT(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_code ORDER BY shared_buyers DESC, other_product_code) AS INTEGER) AS pair_rank
    FROM pairs
)
SELECT r.product_code, pair_rank, other_product_code, shared_buyers, shared_buyers / x.n AS buyer_share,
       (shared_buyers / x.n) / (y.n / (SELECT COUNT(DISTINCT user_uuid) FROM bought)) AS lift
FROM ranked r JOIN buyers x ON r.product_code = x.product_code JOIN buyers y ON other_product_code = y.product_code
WHERE pair_rank <= 5
