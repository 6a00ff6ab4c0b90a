-- Every image with its 1-based place in its product's gallery order.
SELECT id AS image_id, product_id, coalesce(position, sort_order) AS position,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY coalesce(position, sort_order) ASC NULLS LAST, id) AS INTEGER) AS ordinal,
       url, coalesce(alt_text, alt) AS alt_text
FROM product_images
