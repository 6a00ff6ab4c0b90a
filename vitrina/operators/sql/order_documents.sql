-- Admin order detail of every order, once per payment, lines in creation order with current product fields.
WITH l AS (
  SELECT l.order_id,
         list({'line_id': l.id, 'product_id': l.product_id, 'product_variant_id': l.product_variant_id,
               'product_name': l.product_name, 'variant_name': l.variant_name, 'unit_price_eur': l.unit_price_eur,
               'quantity': l.quantity, 'subtotal_eur': l.subtotal_eur, 'current_name': p.name,
               'product_slug': p.slug, 'product_active': p.is_active} ORDER BY l.created_at NULLS LAST, l.id) AS lines
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id GROUP BY l.order_id)
SELECT o.id AS order_id, o.user_id, o.status, o.subtotal_eur, o.shipping_eur, o.discount_eur, o.total_eur, o.currency,
       o.created_at, o.tracking_number, o.guest_email, a.email, a.first_name, a.last_name,
       p.id AS payment_id, p.status AS payment_status, p.payment_method, p.card_brand, p.card_last4,
       coalesce(l.lines, []) AS lines
FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id LEFT JOIN payments p ON p.order_id = o.id
LEFT JOIN l ON l.order_id = o.id
