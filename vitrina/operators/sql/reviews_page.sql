-- First page (10) of approved reviews per product, newest first.
WITH r AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.product_id ORDER BY r.created_at DESC NULLS LAST, r.id) AS rk
  FROM product_reviews r JOIN products p ON p.id = r.product_id WHERE r.is_approved)
SELECT r.product_id, CAST(r.rk AS INTEGER) AS rank, r.id AS review_id, r.rating, r.title, r.body, r.is_verified,
       r.created_at, a.first_name || ' ' || left(a.last_name, 1) || '.' AS author
FROM r LEFT JOIN accounts a ON a.id = r.user_id
WHERE r.rk BETWEEN 1 AND 10
