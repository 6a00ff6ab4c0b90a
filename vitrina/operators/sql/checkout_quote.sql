-- Every order re-quoted as a cart at 2026-07-01 00:00 UTC.
WITH lines AS (
  SELECT l.id AS line_id, l.order_id AS cart_id, l.quantity AS q, p.id AS pid, p.stock AS p_stock, p.price_eur,
         v.id AS vid, v.stock AS v_stock, v.price_extra
  FROM order_lines l
  LEFT JOIN products p ON p.id = l.product_id AND p.is_active
  LEFT JOIN product_variants v ON v.id = l.product_variant_id AND v.product_id = l.product_id),
priced AS (
  SELECT cart_id, line_id,
         CASE WHEN pid IS NULL THEN 'product_not_found'
              WHEN p_stock IS NULL OR p_stock < q THEN 'insufficient_stock'
              WHEN price_eur <= 0 THEN 'invalid_price'
              WHEN vid IS NOT NULL AND price_extra IS NULL THEN 'invalid_price'
              WHEN vid IS NOT NULL AND (v_stock IS NULL OR v_stock < q) THEN 'insufficient_variant_stock' END AS reason,
         (price_eur + CASE WHEN vid IS NOT NULL THEN price_extra ELSE 0 END) * q AS sub
  FROM lines),
carts AS (
  SELECT cart_id, count(*) AS n, arg_min(reason, line_id) FILTER (WHERE reason IS NOT NULL) AS refusal,
         CAST(sum(sub) AS DECIMAL(12,2)) AS subtotal
  FROM priced GROUP BY cart_id),
rates(currency, rate) AS (VALUES ('EUR', 1.0), ('USD', 1.08), ('GBP', 0.86), ('JPY', 163.2), ('CAD', 1.47), ('AUD', 1.65), ('CHF', 0.97)),
q AS (
  SELECT o.id AS cart_id, o.currency, c.n, c.refusal, c.subtotal,
         CAST(CASE WHEN c.subtotal >= 80 THEN 0 ELSE 6.95 END AS DECIMAL(10,2)) AS shipping,
         cp.id AS coupon_id, cp.discount_type, cp.discount_value,
         coalesce(r.rate, 1) AS rate
  FROM shop_orders o LEFT JOIN carts c ON c.cart_id = o.id
  LEFT JOIN coupons cp ON cp.code = upper(o.coupon_code) AND cp.is_active
       AND (cp.valid_from IS NULL OR cp.valid_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
       AND (cp.valid_until IS NULL OR cp.valid_until >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
       AND (cp.max_uses IS NULL OR cp.uses_count < cp.max_uses)
       AND cp.min_order_eur IS NOT NULL AND c.subtotal >= cp.min_order_eur
  LEFT JOIN rates r ON r.currency = o.currency),
d AS (
  SELECT *, CAST(CASE WHEN coupon_id IS NULL THEN 0
                      WHEN discount_type = 'percent' THEN round(subtotal * discount_value * 0.01, 2)
                      ELSE least(discount_value, subtotal) END AS DECIMAL(12,2)) AS discount
  FROM q),
t AS (
  SELECT *, CAST(subtotal + shipping - discount AS DECIMAL(12,2)) AS total FROM d),
m AS (
  SELECT *, CAST(round(total * CAST(rate AS DECIMAL(10,6)) * 100, 0) AS BIGINT) AS minor FROM t)
SELECT cart_id,
       CASE WHEN n IS NULL THEN 'empty_cart' WHEN refusal IS NOT NULL THEN refusal
            WHEN minor = 0 THEN 'free' WHEN minor < 50 THEN 'below_minimum' ELSE 'payable' END AS outcome,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN subtotal END AS subtotal_eur,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN shipping END AS shipping_eur,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN coupon_id END AS coupon_id,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN discount END AS discount_eur,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN total END AS total_eur,
       currency,
       CASE WHEN n IS NOT NULL AND refusal IS NULL THEN minor END AS minor_units
FROM m
