-- Runs of a client's requests without a pause of more than 30 minutes.
WITH r AS (
  SELECT DISTINCT request_id, ts, method, regexp_replace(path, '/$', '') AS path,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''), ip, 'unknown') AS client
  FROM request_log),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM r WINDOW w AS (PARTITION BY client ORDER BY ts, request_id)),
v AS (
  SELECT *, sum(opens) OVER (PARTITION BY client ORDER BY ts, request_id) AS visit,
         CASE WHEN method = 'GET' AND regexp_full_match(path, '/api/products/[^/]+') THEN path END AS product FROM g)
SELECT client, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests, count(DISTINCT product) AS products_viewed,
       CASE WHEN bool_or(method = 'POST' AND path = '/api/payments/confirm-order') THEN 'order'
            WHEN bool_or(method = 'POST' AND path = '/api/payments/create-intent') THEN 'payment'
            WHEN count(DISTINCT product) > 0 THEN 'product' ELSE 'none' END AS furthest
FROM v GROUP BY client, visit
