-- Buyers (account, else trimmed lower-cased guest e-mail) whose discounted orders exceed a coupon's per-user limit.
WITH u AS (
  SELECT coupon_id,
         coalesce('user:' || CAST(user_id AS VARCHAR), 'guest:' || lower(regexp_replace(guest_email, '^\s+|\s+$', '', 'g'))) AS buyer,
         count(*) AS uses, max(user_id) AS user_id
  FROM shop_orders WHERE coupon_id IS NOT NULL AND discount_eur > 0 GROUP BY 1, 2)
SELECT u.coupon_id, c.code, u.buyer, u.user_id, u.uses, c.max_uses_per_user AS allowed
FROM u JOIN coupons c ON c.id = u.coupon_id
WHERE u.buyer IS NOT NULL AND c.max_uses_per_user IS NOT NULL AND u.uses > c.max_uses_per_user
