-- Every order's shipping record checked by the checkout form rules.
WITH f AS (
  SELECT o.id,
         regexp_replace(o.ship_first_name, '^\s+|\s+$', '', 'g') AS fn,
         regexp_replace(o.ship_last_name, '^\s+|\s+$', '', 'g') AS ln,
         regexp_replace(coalesce(a.email, o.guest_email), '^\s+|\s+$', '', 'g') AS em,
         regexp_replace(o.ship_address1, '^\s+|\s+$', '', 'g') AS a1,
         regexp_replace(o.ship_city, '^\s+|\s+$', '', 'g') AS ci,
         regexp_replace(o.ship_postal_code, '^\s+|\s+$', '', 'g') AS pc,
         o.ship_country AS co
  FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id),
r AS (
  SELECT id, CASE WHEN coalesce(fn, '') = '' THEN 'missing_first_name'
                  WHEN coalesce(ln, '') = '' THEN 'missing_last_name'
                  WHEN coalesce(em, '') = '' THEN 'missing_email'
                  WHEN coalesce(a1, '') = '' THEN 'missing_address1'
                  WHEN coalesce(ci, '') = '' THEN 'missing_city'
                  WHEN coalesce(pc, '') = '' THEN 'missing_postal_code'
                  WHEN coalesce(co, '') = '' THEN 'missing_country'
                  WHEN NOT regexp_full_match(em, '[^\s@]+@[^\s@]+\.[^\s@]+') THEN 'invalid_email' END AS reason
  FROM f)
SELECT id AS order_id, reason IS NULL AS valid, reason FROM r
