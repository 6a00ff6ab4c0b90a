-- Guest orders matched to accounts by trimmed, lower-cased e-mail.
SELECT o.id AS order_id, min(a.id) AS account_id, count(*) AS matches
FROM shop_orders o JOIN accounts a
  ON lower(regexp_replace(o.guest_email, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.email, '^\s+|\s+$', '', 'g'))
WHERE o.user_id IS NULL AND o.guest_email IS NOT NULL
GROUP BY o.id
