-- Active products per stock band for every category.
SELECT c.id AS category_id, c.slug,
       count(p.id) FILTER (WHERE p.stock = 0) AS sin_stock,
       count(p.id) FILTER (WHERE p.stock <> 0 AND p.stock <= 3) AS pocas_unidades,
       count(p.id) FILTER (WHERE p.stock > 3 AND p.stock <= 10) AS stock_bajo,
       count(p.id) FILTER (WHERE p.stock > 10 OR p.stock IS NULL) AS disponible,
       count(p.id) FILTER (WHERE p.stock BETWEEN 1 AND 10) AS showing_count
FROM categories c LEFT JOIN products p ON p.category_id = c.id AND p.is_active
GROUP BY c.id, c.slug
