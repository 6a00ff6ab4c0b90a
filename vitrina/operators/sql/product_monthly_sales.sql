-- Units, line revenue and distinct orders per product and Madrid month, revenue orders only.
SELECT l.product_id,
       CAST(date_trunc('month', (o.created_at AT TIME ZONE 'Europe/Madrid')) AS DATE) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price_eur) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT l.order_id) AS orders
FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
WHERE o.status IN ('paid','processing','shipped','delivered')
GROUP BY 1, 2
