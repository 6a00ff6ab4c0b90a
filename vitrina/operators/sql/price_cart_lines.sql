-- Every order line re-priced as a cart line against today's catalog.
WITH j AS (
  SELECT l.id AS line_id, l.order_id AS cart_id, l.quantity AS q, p.id AS pid, p.stock AS p_stock, p.price_eur,
         v.id AS vid, v.stock AS v_stock, v.price_extra
  FROM order_lines l
  LEFT JOIN products p ON p.id = l.product_id AND p.is_active
  LEFT JOIN product_variants v ON v.id = l.product_variant_id AND v.product_id = l.product_id),
r AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'product_not_found'
                 WHEN p_stock IS NULL OR p_stock < q THEN 'insufficient_stock'
                 WHEN price_eur <= 0 THEN 'invalid_price'
                 WHEN vid IS NOT NULL AND price_extra IS NULL THEN 'invalid_price'
                 WHEN vid IS NOT NULL AND (v_stock IS NULL OR v_stock < q) THEN 'insufficient_variant_stock' END AS reason,
            CAST(price_eur + CASE WHEN vid IS NOT NULL THEN price_extra ELSE 0 END AS DECIMAL(11,2)) AS unit
  FROM j)
SELECT line_id, cart_id, reason, vid IS NOT NULL AS variant_matched,
       CASE WHEN reason IS NULL THEN unit END AS unit_price_eur,
       CASE WHEN reason IS NULL THEN CAST(unit * q AS DECIMAL(22,2)) END AS subtotal_eur
FROM r
