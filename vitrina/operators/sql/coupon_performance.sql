-- Per coupon: revenue orders using it with a discount, discount and revenue sums, first and last use.
SELECT c.id AS coupon_id, c.code,
       count(o.id) AS orders,
       CAST(coalesce(sum(o.discount_eur), 0) AS DECIMAL(20,2)) AS discount_eur,
       CAST(coalesce(sum(o.total_eur), 0) AS DECIMAL(20,2)) AS revenue_eur,
       min(o.created_at) AS first_used, max(o.created_at) AS last_used
FROM coupons c LEFT JOIN shop_orders o
  ON o.coupon_id = c.id AND o.discount_eur > 0 AND o.status IN ('paid','processing','shipped','delivered')
GROUP BY c.id, c.code
