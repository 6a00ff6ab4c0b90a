-- All mail due at 2026-07-01 00:00 UTC on a first run, with every restock compared with every subscription.
WITH ev AS (
  SELECT event_id, arg_min(created_at, received_at) AS due, arg_min(json_extract_string(payload, '$.object.id'), received_at) AS intent_id
  FROM payment_events WHERE event_type = 'payment_intent.succeeded' AND json_valid(payload) GROUP BY event_id),
paid AS (SELECT p.order_id, min(ev.due) AS due FROM ev JOIN payments p ON p.payment_intent_id = ev.intent_id GROUP BY p.order_id),
o AS (SELECT o.*, coalesce(a.email, o.guest_email) AS recipient FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id),
ch AS (SELECT DISTINCT id, product_id, changed_at, coalesce(stock, 0) AS level FROM stock_changes),
st AS (SELECT *, lag(level) OVER (PARTITION BY product_id ORDER BY changed_at, id) AS before FROM ch),
back AS (
  SELECT s.id, s.email, min(st.changed_at) AS due FROM stock_subscriptions s JOIN st ON st.product_id = s.product_id
  WHERE s.notified_at IS NULL AND st.before = 0 AND st.level > 0 AND st.changed_at >= s.created_at GROUP BY ALL)
SELECT 'order_confirmation' AS kind, o.id AS entity_id, recipient AS email, paid.due AS due_at
FROM o JOIN paid ON paid.order_id = o.id WHERE recipient IS NOT NULL
UNION ALL
SELECT 'checkout_reminder', id, recipient, checkout_started_at + INTERVAL 2 HOUR FROM o
WHERE status = 'pending' AND checkout_started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 2 HOUR AND recipient IS NOT NULL
UNION ALL
SELECT 'restock_notice', id, email, due FROM back
