-- Per account with orders: counts, revenue (revenue statuses), half-up mean ticket, first and last order.
WITH s AS (
  SELECT user_id,
         count(*) AS orders,
         count(*) FILTER (WHERE status IN ('paid','processing','shipped','delivered')) AS rev_orders,
         coalesce(sum(total_eur) FILTER (WHERE status IN ('paid','processing','shipped','delivered')), 0) AS revenue,
         min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, orders, rev_orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CASE WHEN rev_orders > 0 THEN CAST(((2 * CAST(round(revenue * 100) AS BIGINT) + rev_orders) // (2 * rev_orders)) / 100.0 AS DECIMAL(20,2)) END AS avg_ticket,
       first_order_at, last_order_at
FROM s
