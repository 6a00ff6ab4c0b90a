-- Replays the request log through the general and route rate limits with a recursive fold per (path, client).
WITH RECURSIVE h AS (
  SELECT request_id, any_value(ts) AS ts, any_value(method) AS method, any_value(path) AS path,
         any_value(coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''), ip, 'unknown')) AS client
  FROM request_log GROUP BY request_id),
k AS (
  SELECT request_id, ts, epoch_us(ts) AS t, path, client,
         row_number() OVER (PARTITION BY path, client ORDER BY epoch_us(ts), request_id) AS rn,
         CASE WHEN method = 'POST' THEN CASE path WHEN '/api/auth/login' THEN 'login' WHEN '/api/auth/register' THEN 'register'
              WHEN '/api/coupons/validate' THEN 'coupon' WHEN '/api/auth/forgot-password' THEN 'forgot_password'
              WHEN '/api/auth/reset-password' THEN 'reset_password' END END AS rp,
         CASE path WHEN '/api/auth/login' THEN 900 WHEN '/api/auth/register' THEN 3600 WHEN '/api/coupons/validate' THEN 300
              WHEN '/api/auth/forgot-password' THEN 3600 WHEN '/api/auth/reset-password' THEN 900 END * CAST(1000000 AS BIGINT) AS rw,
         CASE path WHEN '/api/auth/login' THEN 10 WHEN '/api/auth/register' THEN 5 WHEN '/api/coupons/validate' THEN 20
              WHEN '/api/auth/forgot-password' THEN 5 WHEN '/api/auth/reset-password' THEN 10 END AS rmax
  FROM h),
g AS (
  SELECT k.*, CASE WHEN rp IS NOT NULL THEN true ELSE false END AS ra FROM k),
r AS (
  SELECT path, client, rn, request_id, ts, t, rp, rw, rmax,
         t AS gs, 1 AS gc,
         rp IS NOT NULL AS ra,
         CASE WHEN rp IS NOT NULL THEN t END AS rs, CASE WHEN rp IS NOT NULL THEN 1 ELSE 0 END AS rc
  FROM g WHERE rn = 1
  UNION ALL
  SELECT n.path, n.client, n.rn, n.request_id, n.ts, n.t, n.rp, n.rw, n.rmax,
         CASE WHEN n.t >= r.gs + 60000000 THEN n.t ELSE r.gs END,
         CASE WHEN n.t >= r.gs + 60000000 THEN 1 ELSE r.gc + 1 END,
         n.rp IS NOT NULL AND (CASE WHEN n.t >= r.gs + 60000000 THEN 1 ELSE r.gc + 1 END) <= 200,
         CASE WHEN n.rp IS NOT NULL AND (CASE WHEN n.t >= r.gs + 60000000 THEN 1 ELSE r.gc + 1 END) <= 200
              THEN CASE WHEN r.rs IS NULL OR n.t >= r.rs + n.rw THEN n.t ELSE r.rs END ELSE r.rs END,
         CASE WHEN n.rp IS NOT NULL AND (CASE WHEN n.t >= r.gs + 60000000 THEN 1 ELSE r.gc + 1 END) <= 200
              THEN CASE WHEN r.rs IS NULL OR n.t >= r.rs + n.rw THEN 1 ELSE r.rc + 1 END ELSE r.rc END
  FROM r JOIN g n ON n.path = r.path AND n.client = r.client AND n.rn = r.rn + 1)
SELECT request_id, 'general' AS policy, path, client, ts, CAST(gc AS BIGINT) AS hit_number,
       CAST((gs + 60000000 - t + 999999) // 1000000 AS BIGINT) AS retry_after_s
FROM r WHERE gc > 200
UNION ALL
SELECT request_id, rp, path, client, ts, CAST(rc AS BIGINT), CAST((rs + rw - t + 999999) // 1000000 AS BIGINT)
FROM r WHERE ra AND rc > rmax
