-- Every category with its number of active products.
SELECT c.id AS category_id, c.name, c.slug, c.sort_order,
       (SELECT count(*) FROM products p WHERE p.category_id = c.id AND p.is_active) AS product_count
FROM categories c
