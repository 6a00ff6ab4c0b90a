-- What each requested erasure of an account does, counted account by account.
WITH a AS (
  SELECT id, email, EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = accounts.id) AS kept FROM accounts
  WHERE id IN (SELECT user_id FROM shop_requests WHERE action = 'erase_account')),
f AS (
  SELECT user_id, product_id, arg_max(action, (requested_at, id)) AS last FROM shop_requests
  WHERE action IN ('add_favorite', 'remove_favorite') GROUP BY ALL)
SELECT id AS account_id, kept,
  CASE WHEN kept THEN 0 ELSE (SELECT count(*) FROM product_reviews r WHERE r.user_id = a.id) END AS reviews_detached,
  CASE WHEN kept THEN 0 ELSE (SELECT count(*) FROM f JOIN products p ON p.id = f.product_id AND p.is_active
                              WHERE f.user_id = a.id AND last = 'add_favorite') END AS favorites_deleted,
  CASE WHEN kept THEN 0 ELSE (SELECT count(*) FROM stock_subscriptions s WHERE lower(s.email) = lower(a.email)) END AS subscriptions_deleted,
  CASE WHEN kept THEN 0 ELSE (SELECT count(DISTINCT request_id) FROM request_log l WHERE l.user_id = a.id) END AS requests_detached
FROM a
