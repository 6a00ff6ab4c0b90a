-- Periods with stock at or below zero and the subscriptions waiting in each, by direct comparison.
WITH l AS (
  SELECT product_id, changed_at, arg_max(coalesce(stock, 0), id) AS level FROM stock_changes GROUP BY ALL),
f AS (
  SELECT *, level <= 0 AND coalesce(lag(level) OVER w, 1) > 0 AS begins FROM l WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)),
o AS (
  SELECT f.product_id, f.changed_at AS started_at,
         (SELECT min(changed_at) FROM l WHERE l.product_id = f.product_id AND l.changed_at > f.changed_at AND level > 0) AS ended_at
  FROM f WHERE begins)
SELECT product_id, started_at, ended_at,
       (SELECT min(level) FROM l WHERE l.product_id = o.product_id AND changed_at >= started_at
          AND (ended_at IS NULL OR changed_at < ended_at)) AS lowest_stock,
       (SELECT count(*) FROM stock_subscriptions s WHERE s.product_id = o.product_id
          AND (ended_at IS NULL OR s.created_at < ended_at)
          AND (s.notified_at IS NULL OR s.notified_at > started_at)) AS waiting
FROM o
