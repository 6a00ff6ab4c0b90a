-- Receipt fields of every order as the account page shows them.
WITH l AS (
  SELECT order_id, list({'product_name': product_name, 'variant_name': variant_name, 'quantity': quantity,
                         'amount': CAST(unit_price_eur * quantity AS DECIMAL(12,2))} ORDER BY id) AS lines
  FROM order_lines WHERE product_name IS NOT NULL AND product_name <> '' GROUP BY order_id),
a AS (
  SELECT id, list_filter([
           CASE WHEN coalesce(ship_first_name, '') <> '' AND coalesce(ship_last_name, '') <> ''
                THEN ship_first_name || ' ' || ship_last_name END,
           ship_address1,
           CASE WHEN coalesce(ship_postal_code, '') <> '' AND coalesce(ship_city, '') <> ''
                THEN ship_postal_code || ' ' || ship_city ELSE ship_city END,
           ship_country], lambda x: x IS NOT NULL AND x <> '') AS parts
  FROM shop_orders)
SELECT o.id AS order_id, upper(right(CAST(o.id AS VARCHAR), 8)) AS order_ref,
       lpad(CAST(day(o.created_at AT TIME ZONE 'Europe/Madrid') AS VARCHAR), 2, '0') || ' de ' ||
       (['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'])[month(o.created_at AT TIME ZONE 'Europe/Madrid')]
       || ' de ' || CAST(year(o.created_at AT TIME ZONE 'Europe/Madrid') AS VARCHAR) AS date_long,
       CASE o.status WHEN 'paid' THEN 'Pagado' WHEN 'processing' THEN 'En proceso' WHEN 'shipped' THEN 'Enviado'
            WHEN 'delivered' THEN 'Entregado' WHEN 'pending' THEN 'Pendiente' WHEN 'cancelled' THEN 'Cancelado'
            WHEN 'refunded' THEN 'Reembolsado' ELSE o.status END AS status_label,
       coalesce(l.lines, []) AS lines,
       CASE WHEN len(a.parts) > 0 THEN array_to_string(a.parts, ' · ') END AS address,
       (o.shipping_eur IS NULL OR o.shipping_eur = 0) AS free_shipping, o.total_eur
FROM shop_orders o JOIN a ON a.id = o.id LEFT JOIN l ON l.order_id = o.id
