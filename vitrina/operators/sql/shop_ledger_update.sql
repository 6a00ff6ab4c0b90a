-- What one run over the shop's books inserts, updates and leaves, per table; keys of new rows are texts.
WITH ok AS (
  SELECT event_id, arg_min(event_type, received_at) AS type, arg_min(created_at, received_at) AS created,
         arg_min(payload, received_at) AS payload
  FROM payment_events WHERE json_valid(payload) GROUP BY event_id),
i AS (
  SELECT payload->>'$.object.id' AS intent, arg_min((payload->'$.object'), (created, event_id)) AS o
  FROM ok WHERE type = 'payment_intent.succeeded' GROUP BY 1),
n AS (
  SELECT intent, o->>'latest_charge' AS charge, CAST(o->'metadata'->>'total_eur' AS DECIMAL(10,2)) AS total,
         CAST(o->'metadata'->>'discount_eur' AS DECIMAL(10,2)) AS discount,
         CAST(nullif(o->'metadata'->>'coupon_id', '') AS BIGINT) AS coupon,
         CAST(coalesce(o->'metadata'->>'items_compact', o->'metadata'->>'items_json') AS JSON) AS items
  FROM i WHERE intent IS NOT NULL
    AND intent NOT IN (SELECT payment_intent_id FROM payments WHERE payment_intent_id IS NOT NULL)),
x AS (SELECT unnest(CAST(items AS JSON[])) AS x FROM n),
l AS (
  SELECT CAST(coalesce(x->>'pid', x->>'product_id') AS BIGINT) AS product, CAST(coalesce(x->>'vid', x->>'variant_id') AS BIGINT) AS variant,
         CAST(coalesce(x->>'qty', x->>'quantity') AS INT) AS q,
         CAST(coalesce(x->>'eur', x->>'unit_price_eur') AS DECIMAL(10,2)) AS price FROM x),
p AS (
  SELECT CAST(id AS TEXT) AS id, CAST(order_id AS TEXT) AS ord, payment_intent_id AS intent, charge_id AS charge, status,
         failure_message AS fm, refund_amount_eur AS refund, true AS old FROM payments
  UNION ALL SELECT intent, intent, intent, charge, 'succeeded', NULL, NULL, false FROM n),
c AS (
  SELECT p.id, ok.* FROM ok JOIN p ON p.intent = payload->>'$.object.id'
  WHERE type IN ('payment_intent.succeeded', 'payment_intent.payment_failed')
  UNION ALL SELECT p.id, ok.* FROM ok JOIN p ON p.charge = payload->>'$.object.id' WHERE type = 'charge.refunded'),
f AS (
  SELECT id, arg_max(type, (created, event_id)) AS last,
         arg_max(coalesce(payload->>'$.object.last_payment_error.message', 'Pago fallido'), (created, event_id))
           FILTER (type = 'payment_intent.payment_failed') AS new_fm,
         arg_max(CAST(payload->>'$.object.amount_refunded' AS DECIMAL(20,0)) / 100, (created, event_id))
           FILTER (type = 'charge.refunded') AS new_refund,
         bool_or(type = 'charge.refunded') AS refunded
  FROM c GROUP BY id),
pn AS (
  SELECT p.*, refunded, coalesce(new_fm, fm) AS fm2, CASE WHEN refunded THEN CAST(new_refund AS DECIMAL(10,2)) ELSE refund END AS refund2,
         CASE last WHEN 'payment_intent.succeeded' THEN 'succeeded' WHEN 'payment_intent.payment_failed' THEN 'failed'
                   WHEN 'charge.refunded' THEN 'refunded' ELSE status END AS status2
  FROM p LEFT JOIN f USING (id)),
o AS (
  SELECT CAST(id AS TEXT) AS id, status, total_eur AS total, true AS old FROM shop_orders
  UNION ALL SELECT intent, 'paid', total, false FROM n),
o2 AS (
  SELECT *, CASE WHEN id IN (SELECT ord FROM pn WHERE refunded AND ord IS NOT NULL) THEN 'refunded' ELSE status END AS status2 FROM o),
s AS (SELECT id, stock, stock - coalesce((SELECT sum(q) FROM l WHERE product = products.id), 0) AS stock2 FROM products),
v AS (SELECT id, stock, stock - coalesce((SELECT sum(q) FROM l WHERE variant = product_variants.id), 0) AS stock2 FROM product_variants),
u AS (SELECT * FROM n WHERE coupon IS NOT NULL AND discount > 0),
k AS (SELECT id, uses_count, uses_count + (SELECT count(*) FROM u WHERE coupon = coupons.id) AS uses2 FROM coupons),
r AS (
  SELECT 'shop_orders' AS table_name, count(*) FILTER (NOT old) AS inserted, count(*) FILTER (old AND status2 IS DISTINCT FROM status) AS updated,
         count(*) AS rows_after, sum(total) FILTER (status2 IN ('paid', 'processing', 'shipped', 'delivered')) AS control FROM o2
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM l), 0, (SELECT count(*) FROM l) + count(*),
         sum(subtotal_eur) + coalesce((SELECT sum(q * price) FROM l), 0) FROM order_lines
  UNION ALL SELECT 'payments', count(*) FILTER (NOT old),
         count(*) FILTER (old AND (status2, fm2, refund2) IS DISTINCT FROM (status, fm, refund)), count(*), sum(refund2) FROM pn
  UNION ALL SELECT 'products', 0, count(*) FILTER (stock2 <> stock), count(*), sum(stock2) FROM s
  UNION ALL SELECT 'product_variants', 0, count(*) FILTER (stock2 <> stock), count(*), sum(stock2) FROM v
  UNION ALL SELECT 'coupons', 0, count(*) FILTER (uses2 <> uses_count), count(*), sum(uses2) FROM k
  UNION ALL SELECT 'coupon_uses', count(*), 0, count(*), sum(discount) FROM u)
SELECT table_name, inserted, updated, rows_after, CAST(coalesce(control, 0) AS DECIMAL(24,2)) AS control FROM r
