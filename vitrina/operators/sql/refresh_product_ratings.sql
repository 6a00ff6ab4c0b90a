-- Refreshed stored ratings of products with reviews created or updated since 2026-06-01 UTC.
WITH ch AS (
  SELECT DISTINCT product_id FROM product_reviews
  WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' OR updated_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
a AS (SELECT product_id, count(*) AS n, sum(rating) AS s FROM product_reviews WHERE is_approved GROUP BY product_id)
SELECT p.id AS product_id, CAST(coalesce(a.n, 0) AS INTEGER) AS review_count,
       CAST(CASE WHEN a.n > 0 THEN sign(a.s) * ((2 * abs(a.s) * 100 + a.n) // (2 * a.n)) / 100.0 ELSE 0 END AS DECIMAL(3,2)) AS rating_avg
FROM products p JOIN ch ON ch.product_id = p.id LEFT JOIN a ON a.product_id = p.id
