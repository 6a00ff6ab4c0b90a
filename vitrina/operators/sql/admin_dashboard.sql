-- All-time dashboard totals and the ten newest orders with their buyers.
SELECT
  (SELECT count(*) FROM shop_orders WHERE status = 'paid') AS total_orders,
  (SELECT CAST(coalesce(sum(total_eur), 0) AS DECIMAL(20,2)) FROM shop_orders
    WHERE status IN ('paid','processing','shipped','delivered')) AS total_revenue,
  (SELECT count(*) FROM products WHERE is_active) AS active_products,
  (SELECT count(*) FROM accounts WHERE role = 'customer') AS total_customers,
  (SELECT list({'order_id': r.id, 'status': r.status, 'total_eur': r.total_eur, 'created_at': r.created_at,
                'first_name': a.first_name, 'last_name': a.last_name, 'email': a.email}
               ORDER BY r.created_at DESC, r.id DESC)
   FROM (SELECT * FROM shop_orders ORDER BY created_at DESC, id DESC LIMIT 10) r
   LEFT JOIN accounts a ON a.id = r.user_id) AS recent_orders
