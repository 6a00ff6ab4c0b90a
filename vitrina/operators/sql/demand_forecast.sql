-- Expected units: a product's share of all units so far, times the shop's mean over the last three periods of 28 days.
WITH s AS (
  SELECT l.product_id, l.quantity AS q, epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - o.created_at) / 86400 AS age
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered') AND l.product_id IS NOT NULL
    AND o.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
t AS (
  SELECT sum(q) FILTER (age <= 84) / 3 / sum(q) AS now,
         sum(q) FILTER (age > 28 AND age <= 112) / 3 / sum(q) FILTER (age > 28) AS before FROM s),
p AS (
  SELECT product_id, sum(q) AS past, sum(q) FILTER (age > 28) AS past_before, sum(q) FILTER (age <= 28) AS actual
  FROM s GROUP BY product_id)
SELECT id AS product_id, stock, coalesce(past * (SELECT now FROM t), 0)::DOUBLE AS expected_units,
       coalesce(past_before * (SELECT before FROM t), 0)::DOUBLE AS backtest_units, coalesce(actual, 0)::BIGINT AS actual_units
FROM products LEFT JOIN p ON p.product_id = id WHERE is_active
