-- Orders disagreeing with their payments, and payments pointing to no order.
SELECT id AS order_id, 'no_succeeded_payment' AS issue FROM shop_orders o
WHERE status IN ('paid','processing','shipped','delivered') AND total_eur <> 0
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.status = 'succeeded')
UNION
SELECT o.id, 'amount_mismatch' FROM shop_orders o JOIN payments p ON p.order_id = o.id
WHERE p.status = 'succeeded' AND p.amount_eur <> o.total_eur
UNION
SELECT id, 'refund_not_recorded' FROM shop_orders o WHERE status = 'refunded'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.status IN ('refunded','partially_refunded'))
UNION
SELECT p.order_id, 'orphan_payment' FROM payments p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
