-- Final payment state after applying every valid settling event once, in event order.
WITH ev AS (
  SELECT event_id, arg_min(event_type, received_at) AS type, arg_min(created_at, received_at) AS created_at,
         arg_min(payload, received_at) AS payload
  FROM payment_events WHERE json_valid(payload) GROUP BY event_id),
e AS (
  SELECT event_id, type, created_at, payload->>'$.object.id' AS oid,
         payload->>'$.object.last_payment_error.message' AS msg,
         CAST(payload->>'$.object.amount_refunded' AS BIGINT) AS ar
  FROM ev WHERE type IN ('payment_intent.succeeded', 'payment_intent.payment_failed', 'charge.refunded')),
ch AS (
  SELECT p.id AS payment_id, p.order_id, e.* FROM e JOIN payments p ON p.payment_intent_id = e.oid
  WHERE e.type <> 'charge.refunded'
  UNION ALL
  SELECT p.id, p.order_id, e.* FROM e JOIN payments p ON p.charge_id = e.oid WHERE e.type = 'charge.refunded'),
f AS (
  SELECT payment_id, order_id,
         arg_max(CASE type WHEN 'payment_intent.succeeded' THEN 'succeeded' WHEN 'payment_intent.payment_failed' THEN 'failed'
                 ELSE 'refunded' END, (created_at, event_id)) AS status,
         arg_max(coalesce(msg, 'Pago fallido'), (created_at, event_id)) FILTER (WHERE type = 'payment_intent.payment_failed') AS fm,
         arg_max(CAST(CAST(ar AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)), (created_at, event_id)) FILTER (WHERE type = 'charge.refunded') AS ra,
         bool_or(type = 'charge.refunded') AS refunded
  FROM ch GROUP BY payment_id, order_id),
ro AS (SELECT DISTINCT order_id FROM f WHERE refunded)
SELECT f.payment_id, f.order_id, f.status, coalesce(f.fm, p.failure_message) AS failure_message,
       CASE WHEN f.refunded THEN f.ra ELSE p.refund_amount_eur END AS refund_amount_eur,
       CASE WHEN o.id IS NULL THEN NULL WHEN ro.order_id IS NOT NULL THEN 'refunded' ELSE o.status END AS order_status
FROM f JOIN payments p ON p.id = f.payment_id LEFT JOIN shop_orders o ON o.id = f.order_id
LEFT JOIN ro ON ro.order_id = f.order_id
