-- Product page document of every active product, with ordered image and variant arrays.
WITH img AS (
  SELECT product_id, list({'id': id, 'url': url, 'url_thumb': url_thumb, 'url_medium': url_medium,
                           'alt_text': coalesce(alt_text, alt), 'position': coalesce(position, sort_order)}
                          ORDER BY coalesce(position, sort_order) ASC NULLS LAST, id) AS images
  FROM (SELECT DISTINCT ON (id) * FROM product_images) GROUP BY product_id),
var AS (
  SELECT product_id, list({'id': id, 'name': name, 'stock': stock, 'price_extra': price_extra, 'sort_order': sort_order}
                          ORDER BY sort_order ASC NULLS LAST, id) AS variants
  FROM (SELECT DISTINCT ON (id) * FROM product_variants) GROUP BY product_id)
SELECT p.id AS product_id, p.name, p.slug, p.description, p.material, p.price_eur,
       CASE WHEN p.stock = 0 THEN 'sin_stock' WHEN p.stock <= 3 THEN 'pocas_unidades'
            WHEN p.stock <= 10 THEN 'stock_bajo' ELSE 'disponible' END AS stock_status,
       coalesce(p.stock BETWEEN 1 AND 10, false) AS show_stock_count,
       c.name AS category_name, c.slug AS category_slug, img.images, var.variants
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN img ON img.product_id = p.id LEFT JOIN var ON var.product_id = p.id
WHERE p.is_active
