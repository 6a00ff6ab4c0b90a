-- Order-confirmation mail list from succeeded intent events (first run).
WITH ev AS (
  SELECT event_id, arg_min(created_at, received_at) AS created_at,
         arg_min(json_extract_string(payload, '$.object.id'), received_at) AS intent_id
  FROM payment_events WHERE event_type = 'payment_intent.succeeded' AND json_valid(payload)
  GROUP BY event_id),
po AS (
  SELECT p.order_id, arg_min(ev.event_id, (ev.created_at, ev.event_id)) AS event_id
  FROM ev JOIN payments p ON p.payment_intent_id = ev.intent_id GROUP BY p.order_id),
l AS (
  SELECT order_id, list({'product_name': product_name, 'variant_name': variant_name, 'quantity': quantity,
                         'subtotal_eur': subtotal_eur} ORDER BY id) AS lines
  FROM order_lines GROUP BY order_id)
SELECT o.id AS order_id, po.event_id, coalesce(a.email, o.guest_email) AS email, o.total_eur, o.shipping_eur,
       o.discount_eur, o.created_at, coalesce(l.lines, []) AS lines
FROM shop_orders o JOIN po ON po.order_id = o.id LEFT JOIN accounts a ON a.id = o.user_id
LEFT JOIN l ON l.order_id = o.id
WHERE coalesce(a.email, o.guest_email) IS NOT NULL
