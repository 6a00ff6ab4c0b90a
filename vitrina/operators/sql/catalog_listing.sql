-- First catalog page for the search 'plata', cheapest first, 20 per page.
WITH cand AS (
  SELECT p.*, c.slug AS category_slug FROM products p LEFT JOIN categories c ON c.id = p.category_id
  WHERE p.is_active AND (p.name ILIKE '%plata%' OR p.description ILIKE '%plata%' OR p.material ILIKE '%plata%')),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY price_eur, id) AS rk, count(*) OVER () AS total FROM cand),
img AS (
  SELECT product_id, url,
         row_number() OVER (PARTITION BY product_id ORDER BY coalesce(position, sort_order) ASC NULLS LAST, id) AS rn
  FROM product_images),
var AS (
  SELECT product_id, list({'id': id, 'name': name, 'stock': stock, 'price_extra': price_extra}
                          ORDER BY sort_order ASC NULLS LAST, id) AS variants
  FROM (SELECT DISTINCT ON (id) * FROM product_variants) GROUP BY product_id)
SELECT CAST(r.rk AS INTEGER) AS rank, r.id AS product_id, r.name, r.slug, r.price_eur,
       CASE WHEN r.stock = 0 THEN 'sin_stock' WHEN r.stock <= 3 THEN 'pocas_unidades'
            WHEN r.stock <= 10 THEN 'stock_bajo' ELSE 'disponible' END AS stock_status,
       r.category_slug, i.url AS main_image_url, v.variants, r.total, CAST(ceil(r.total / 20) AS INTEGER) AS pages
FROM ranked r LEFT JOIN img i ON i.product_id = r.id AND i.rn = 1 LEFT JOIN var v ON v.product_id = r.id
WHERE r.rk BETWEEN 1 AND 20
