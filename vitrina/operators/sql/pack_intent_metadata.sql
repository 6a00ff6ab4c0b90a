-- Intent metadata of every payable re-quoted cart (see checkout_quote).
WITH lines AS (
  SELECT l.id AS line_id, l.order_id AS cart_id, l.product_id, l.product_variant_id, l.quantity AS q,
         p.id AS pid, p.stock AS p_stock, p.price_eur, v.id AS vid, v.stock AS v_stock, v.price_extra
  FROM order_lines l
  LEFT JOIN products p ON p.id = l.product_id AND p.is_active
  LEFT JOIN product_variants v ON v.id = l.product_variant_id AND v.product_id = l.product_id),
priced AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'product_not_found'
              WHEN p_stock IS NULL OR p_stock < q THEN 'insufficient_stock'
              WHEN price_eur <= 0 THEN 'invalid_price'
              WHEN vid IS NOT NULL AND price_extra IS NULL THEN 'invalid_price'
              WHEN vid IS NOT NULL AND (v_stock IS NULL OR v_stock < q) THEN 'insufficient_variant_stock' END AS reason,
         CAST(price_eur + CASE WHEN vid IS NOT NULL THEN price_extra ELSE 0 END AS DECIMAL(11,2)) AS unit
  FROM lines),
carts AS (
  SELECT cart_id, count(*) AS n, count(reason) AS refused, CAST(sum(unit * q) AS DECIMAL(12,2)) AS subtotal,
         '[' || string_agg('{"pid":' || product_id || ',"vid":' || coalesce(CAST(product_variant_id AS VARCHAR), 'null')
                           || ',"qty":' || q || ',"eur":' || CAST(unit AS VARCHAR) || '}', ',' ORDER BY line_id) || ']' AS items
  FROM priced GROUP BY cart_id),
rates(currency, rate, rate_text) AS (VALUES ('EUR', 1.0, '1'), ('USD', 1.08, '1.08'), ('GBP', 0.86, '0.86'),
  ('JPY', 163.2, '163.2'), ('CAD', 1.47, '1.47'), ('AUD', 1.65, '1.65'), ('CHF', 0.97, '0.97')),
q AS (
  SELECT o.id AS cart_id, o.currency, c.items, c.subtotal,
         CAST(CASE WHEN c.subtotal >= 80 THEN 0 ELSE 6.95 END AS DECIMAL(10,2)) AS shipping,
         cp.id AS coupon_id, cp.code AS coupon_code, cp.discount_type, cp.discount_value,
         coalesce(r.rate, 1) AS rate, coalesce(r.rate_text, '1') AS rate_text
  FROM shop_orders o JOIN carts c ON c.cart_id = o.id AND c.refused = 0
  LEFT JOIN coupons cp ON cp.code = upper(o.coupon_code) AND cp.is_active
       AND (cp.valid_from IS NULL OR cp.valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
       AND (cp.valid_until IS NULL OR cp.valid_until >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
       AND (cp.max_uses IS NULL OR cp.uses_count < cp.max_uses)
       AND cp.min_order_eur IS NOT NULL AND c.subtotal >= cp.min_order_eur
  LEFT JOIN rates r ON r.currency = o.currency),
t AS (
  SELECT *, CAST(subtotal + shipping - discount AS DECIMAL(12,2)) AS total FROM (
    SELECT *, CAST(CASE WHEN coupon_id IS NULL THEN 0
                        WHEN discount_type = 'percent' THEN round(subtotal * discount_value * 0.01, 2)
                        ELSE least(discount_value, subtotal) END AS DECIMAL(12,2)) AS discount FROM q))
SELECT cart_id, items AS items_compact, CAST(total AS VARCHAR) AS total_eur, CAST(shipping AS VARCHAR) AS shipping_eur,
       CAST(discount AS VARCHAR) AS discount_eur, coalesce(CAST(coupon_id AS VARCHAR), '') AS coupon_id,
       coalesce(coupon_code, '') AS coupon_code, currency, rate_text AS exchange_rate
FROM t WHERE round(total * CAST(rate AS DECIMAL(10,6)) * 100, 0) >= 50
