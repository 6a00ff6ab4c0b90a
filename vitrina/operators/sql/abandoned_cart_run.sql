-- First run of the abandoned-checkout reminder at 2026-07-01 00:00 UTC with a 2 hour delay.
WITH c AS (
  SELECT o.id AS order_id, coalesce(a.email, o.guest_email) AS email,
         coalesce(a.first_name, o.ship_first_name, 'cliente') AS name,
         o.total_eur, o.subtotal_eur, o.shipping_eur, o.checkout_started_at
  FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id
  WHERE o.status = 'pending' AND o.checkout_started_at IS NOT NULL
    AND o.checkout_started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 2 HOUR),
l AS (
  SELECT order_id, list({'product_name': product_name, 'variant_name': variant_name, 'quantity': quantity,
                         'unit_price_eur': unit_price_eur, 'subtotal_eur': subtotal_eur} ORDER BY id) AS lines
  FROM order_lines GROUP BY order_id)
SELECT c.*, coalesce(l.lines, []) AS lines FROM c LEFT JOIN l ON l.order_id = c.order_id
WHERE c.email IS NOT NULL
