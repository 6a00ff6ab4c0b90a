-- The 30-day analytics report at 2026-07-01 00:00 UTC as one nested row.
WITH period AS (
  SELECT * FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY),
rev AS (SELECT * FROM period WHERE status IN ('paid','processing','shipped','delivered')),
daily AS (
  SELECT CAST(created_at AT TIME ZONE 'Europe/Madrid' AS DATE) AS day,
         count(*) FILTER (WHERE status IN ('paid','processing','shipped','delivered')) AS orders,
         CAST(coalesce(sum(total_eur) FILTER (WHERE status IN ('paid','processing','shipped','delivered')), 0) AS DECIMAL(20,2)) AS revenue
  FROM period GROUP BY 1),
mix AS (SELECT status, count(*) AS orders FROM period GROUP BY status),
top AS (
  SELECT l.product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
         CAST(sum(l.quantity * l.unit_price_eur) AS DECIMAL(22,2)) AS revenue
  FROM order_lines l JOIN rev o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
  GROUP BY l.product_id, p.name ORDER BY units_sold DESC, l.product_id LIMIT 5),
prev AS (
  SELECT count(*) AS n, CAST(coalesce(sum(total_eur), 0) AS DECIMAL(20,2)) AS s FROM shop_orders
  WHERE status IN ('paid','processing','shipped','delivered')
    AND created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 60 DAY
    AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY),
ticket AS (
  SELECT CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(20,2))
         ELSE CAST(((2 * CAST(round(sum(total_eur) * 100) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(20,2)) END AS t
  FROM rev)
SELECT 30 AS period_days,
  (SELECT coalesce(list({'day': day, 'orders': orders, 'revenue': revenue} ORDER BY day), []) FROM daily) AS daily,
  (SELECT t FROM ticket) AS average_ticket,
  (SELECT coalesce(list({'status': status, 'orders': orders} ORDER BY orders DESC, status NULLS LAST), []) FROM mix) AS status_mix,
  (SELECT coalesce(list({'product_id': product_id, 'name': name, 'units_sold': units_sold, 'revenue': revenue}
          ORDER BY units_sold DESC, product_id), []) FROM top) AS top_products,
  (SELECT n FROM prev) AS previous_orders,
  (SELECT s FROM prev) AS previous_revenue
