-- Coupon check for every order's code at 2026-07-01 00:00 UTC; earlier uses are the user's
-- discounted orders with that coupon created strictly before the order.
WITH req AS (
  SELECT id AS request_id, regexp_replace(coupon_code, '^\s+|\s+$', '', 'g') AS code, subtotal_eur AS total,
         user_id, created_at
  FROM shop_orders WHERE coupon_code IS NOT NULL),
j AS (
  SELECT r.*, c.id AS coupon_id, c.is_active, c.valid_from, c.valid_until, c.max_uses, c.uses_count,
         c.min_order_eur, c.max_uses_per_user, c.discount_type, c.discount_value,
         (SELECT count(*) FROM shop_orders u WHERE u.user_id = r.user_id AND u.coupon_id = c.id
            AND u.discount_eur > 0 AND u.created_at < r.created_at) AS used
  FROM req r LEFT JOIN coupons c ON lower(c.code) = lower(r.code)),
v AS (
  SELECT *, CASE WHEN code IS NULL OR code = '' THEN 'missing_code'
                 WHEN coupon_id IS NULL THEN 'not_found'
                 WHEN NOT coalesce(is_active, false) THEN 'inactive'
                 WHEN valid_until < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'expired'
                 WHEN valid_from > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'not_yet_valid'
                 WHEN max_uses IS NOT NULL AND uses_count >= max_uses THEN 'exhausted'
                 WHEN total < coalesce(min_order_eur, 0) THEN 'below_min_order'
                 WHEN user_id IS NOT NULL AND max_uses_per_user IS NOT NULL AND used > 0 AND used >= max_uses_per_user
                   THEN 'already_used'
                 ELSE 'valid' END AS verdict,
            CAST(CASE WHEN discount_type = 'percent' THEN round(total * discount_value * 0.01, 2)
                      ELSE least(discount_value, total) END AS DECIMAL(12,2)) AS d
  FROM j)
SELECT request_id, verdict, coupon_id,
       CASE WHEN verdict = 'valid' THEN d END AS discount_eur,
       CASE WHEN verdict = 'valid' THEN CAST(total - d AS DECIMAL(12,2)) END AS new_total_eur
FROM v
