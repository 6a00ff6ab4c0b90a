-- Ledger uses (orders with a coupon and a discount, any status) beside the stored counter.
SELECT c.id AS coupon_id, c.code, c.discount_type, c.discount_value, c.is_active, c.uses_count,
       coalesce(u.n, 0) AS actual_uses, coalesce(u.n, 0) - c.uses_count AS drift, c.created_at
FROM coupons c LEFT JOIN (
  SELECT coupon_id, count(*) AS n FROM shop_orders
  WHERE coupon_id IS NOT NULL AND discount_eur > 0 GROUP BY coupon_id) u ON u.coupon_id = c.id
