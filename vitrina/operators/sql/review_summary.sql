-- Per product: approved review count, half-away-from-zero mean and star counts.
WITH a AS (
  SELECT product_id, count(*) AS n, sum(rating) AS s,
         count(*) FILTER (WHERE rating = 5) AS s5, count(*) FILTER (WHERE rating = 4) AS s4,
         count(*) FILTER (WHERE rating = 3) AS s3, count(*) FILTER (WHERE rating = 2) AS s2,
         count(*) FILTER (WHERE rating = 1) AS s1
  FROM product_reviews WHERE is_approved GROUP BY product_id)
SELECT p.id AS product_id, coalesce(a.n, 0) AS total,
       CASE WHEN a.n > 0 THEN CAST(sign(a.s) * ((2 * abs(a.s) * 100 + a.n) // (2 * a.n)) / 100.0 AS DECIMAL(6,2)) END AS avg_rating,
       coalesce(a.s5, 0) AS five_stars, coalesce(a.s4, 0) AS four_stars, coalesce(a.s3, 0) AS three_stars,
       coalesce(a.s2, 0) AS two_stars, coalesce(a.s1, 0) AS one_star
FROM products p LEFT JOIN a ON a.product_id = p.id
