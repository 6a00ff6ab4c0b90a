-- Each customer's orders, once per payment, with the number of lines.
SELECT o.user_id, o.id AS order_id, p.id AS payment_id, o.status, o.total_eur, o.currency, o.total_customer_currency,
       o.created_at, o.tracking_number, p.status AS payment_status,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = o.id) AS item_count
FROM shop_orders o LEFT JOIN payments p ON p.order_id = o.id
WHERE o.user_id IS NOT NULL
