-- Unapproved reviews, lowest rating first, newest first within a rating.
SELECT CAST(row_number() OVER (ORDER BY r.rating, r.created_at DESC NULLS LAST, r.id) AS INTEGER) AS rank, r.id AS review_id,
       r.product_id, p.name AS product_name, p.slug AS product_slug, a.email AS user_email, a.first_name, a.last_name,
       r.rating, r.is_approved, r.is_verified, r.created_at
FROM product_reviews r JOIN products p ON p.id = r.product_id LEFT JOIN accounts a ON a.id = r.user_id
WHERE r.is_approved = false
