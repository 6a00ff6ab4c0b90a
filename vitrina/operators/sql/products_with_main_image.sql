-- Every product with its category name and first image (lowest position, NULL last, then id).
WITH img AS (
  SELECT product_id, url, url_thumb, url_medium, coalesce(alt_text, alt) AS alt,
         row_number() OVER (PARTITION BY product_id ORDER BY coalesce(position, sort_order) ASC NULLS LAST, id) AS rn
  FROM product_images)
SELECT p.id AS product_id, p.name, p.slug, p.price_eur, p.stock, p.is_active, c.name AS category_name,
       i.url AS image_url, i.url_thumb AS image_thumb, i.url_medium AS image_medium, i.alt AS image_alt, p.created_at
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN img i ON i.product_id = p.id AND i.rn = 1
