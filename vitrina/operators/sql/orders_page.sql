-- First page (20 rows) of the admin order list filtered to pending orders.
WITH o AS (SELECT * FROM shop_orders WHERE status = 'pending'),
j AS (
  SELECT o.*, p.id AS payment_id, p.status AS payment_status, a.email,
         row_number() OVER (ORDER BY o.created_at DESC, o.id DESC, p.id ASC NULLS FIRST) AS rk
  FROM o LEFT JOIN payments p ON p.order_id = o.id LEFT JOIN accounts a ON a.id = o.user_id)
SELECT CAST(rk AS INTEGER) AS rank, id AS order_id, payment_id, status, total_eur, currency, created_at,
       ship_first_name, ship_last_name, ship_country, tracking_number, email, guest_email, payment_status,
       (SELECT count(*) FROM o) AS total
FROM j WHERE rk BETWEEN 1 AND 20
