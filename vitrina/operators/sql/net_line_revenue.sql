-- Lines of revenue orders with their share of the order's discount, in whole cents.
WITH l AS (
  SELECT l.*, CAST(coalesce(o.discount_eur, 0) * 100 AS HUGEINT) AS d, CAST(l.subtotal_eur * 100 AS HUGEINT) AS s
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id AND o.status IN ('paid', 'processing', 'shipped', 'delivered')),
c AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY order_id ORDER BY id) AS HUGEINT) AS upto, CAST(sum(s) OVER (PARTITION BY order_id) AS HUGEINT) AS total,
         max(id) OVER (PARTITION BY order_id) AS last_id FROM l),
r AS (
  SELECT *, CASE WHEN total <> 0 THEN sign(d * upto) * sign(total) * ((2 * abs(d * upto) + abs(total)) // (2 * abs(total)))
                 WHEN id = last_id THEN d ELSE 0 END AS spread FROM c),
x AS (SELECT *, CAST(spread - coalesce(lag(spread) OVER (PARTITION BY order_id ORDER BY id), 0) AS DECIMAL(18,0)) * 0.01 AS share FROM r)
SELECT id AS line_id, order_id, product_id, subtotal_eur AS gross_eur, CAST(share AS DECIMAL(20,2)) AS discount_eur,
       CAST(subtotal_eur - share AS DECIMAL(20,2)) AS net_eur FROM x
