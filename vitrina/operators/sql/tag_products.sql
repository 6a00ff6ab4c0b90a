-- Tone from material and placement from category name, first keyword rule wins.
SELECT p.id AS product_id,
  CASE WHEN lower(coalesce(p.material, '')) LIKE '%oro%' OR lower(coalesce(p.material, '')) LIKE '%gold%'
            OR lower(coalesce(p.material, '')) LIKE '%vermeil%' THEN 'gold'
       WHEN lower(coalesce(p.material, '')) LIKE '%plata%' OR lower(coalesce(p.material, '')) LIKE '%silver%'
            OR lower(coalesce(p.material, '')) LIKE '%925%' THEN 'silver'
       ELSE 'other' END AS tone,
  CASE WHEN lower(coalesce(c.name, '')) LIKE '%anillo%' THEN 'finger'
       WHEN lower(coalesce(c.name, '')) LIKE '%pulsera%' THEN 'wrist'
       WHEN lower(coalesce(c.name, '')) LIKE '%collar%' OR lower(coalesce(c.name, '')) LIKE '%gargantilla%' THEN 'neck'
       WHEN lower(coalesce(c.name, '')) LIKE '%pendiente%' THEN 'ear'
       ELSE 'body' END AS placement
FROM products p LEFT JOIN categories c ON c.id = p.category_id
