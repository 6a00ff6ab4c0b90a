-- Whether each review author bought the reviewed product in a revenue order, and the smallest such order.
WITH pairs AS (SELECT DISTINCT user_id, product_id FROM product_reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
b AS (
  SELECT o.user_id, l.product_id, min(o.id) AS order_id FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.status IN ('paid','processing','shipped','delivered') GROUP BY 1, 2)
SELECT p.user_id, p.product_id, b.order_id IS NOT NULL AS verified, b.order_id
FROM pairs p LEFT JOIN b ON b.user_id = p.user_id AND b.product_id = p.product_id
