-- Pairs of products that share a revenue order, and their lift over chance.
WITH b AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered') AND l.product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, na.n AS orders_a, nb.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
