-- Contact requests with the reason of refusal, or else the topic and the sender's account and latest order.
WITH m AS (
  SELECT *, CASE WHEN coalesce(first_name, '') = '' OR coalesce(email, '') = '' OR coalesce(topic, '') = '' OR coalesce(message, '') = ''
                 THEN 'missing_field' WHEN NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+') THEN 'invalid_email' END AS reason
  FROM shop_requests WHERE action = 'contact'),
s AS (SELECT m.*, CASE WHEN reason IS NULL THEN (SELECT min(a.id) FROM accounts a WHERE lower(trim(a.email)) = lower(trim(m.email))) END AS account_id FROM m),
o AS (
  SELECT s.id, arg_max(o.id, (coalesce(o.created_at, TIMESTAMPTZ '1900-01-01'), o.id)) AS last_order_id FROM s JOIN shop_orders o
    ON o.user_id = s.account_id OR (o.user_id IS NULL AND lower(trim(o.guest_email)) = lower(trim(s.email)))
  WHERE reason IS NULL GROUP BY s.id)
SELECT s.id AS request_id, reason,
  CASE WHEN reason IS NULL THEN CASE topic
    WHEN 'pedido' THEN 'Consulta sobre mi pedido' WHEN 'devolucion' THEN 'Devolución o cambio' WHEN 'talla' THEN 'Consulta de talla / medida'
    WHEN 'producto' THEN 'Información sobre un producto' WHEN 'personalizado' THEN 'Pieza personalizada'
    WHEN 'mayorista' THEN 'Venta al por mayor' WHEN 'otro' THEN 'Otro' ELSE topic END END AS topic_label,
  account_id, last_order_id
FROM s LEFT JOIN o ON o.id = s.id
