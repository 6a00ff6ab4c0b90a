-- Checkouts started per Madrid day by time to the earliest succeeded payment.
WITH paid AS (SELECT order_id, min(created_at) AS paid_at FROM payments WHERE status = 'succeeded' GROUP BY order_id),
s AS (
  SELECT CAST(o.checkout_started_at AT TIME ZONE 'Europe/Madrid' AS DATE) AS day,
         epoch_us(p.paid_at) - epoch_us(o.checkout_started_at) AS w, p.paid_at
  FROM shop_orders o LEFT JOIN paid p ON p.order_id = o.id WHERE o.checkout_started_at IS NOT NULL)
SELECT day, count(*) AS started,
       count(*) FILTER (WHERE w <= 7200000000) AS paid_within_2h,
       count(*) FILTER (WHERE w > 7200000000 AND w <= 86400000000) AS paid_within_1d,
       count(*) FILTER (WHERE w > 86400000000) AS paid_later,
       count(*) FILTER (WHERE paid_at IS NULL) AS never_paid
FROM s GROUP BY day
