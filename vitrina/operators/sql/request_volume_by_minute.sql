-- Distinct requests and clients per UTC minute and route.
WITH h AS (
  SELECT DISTINCT request_id, date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute,
         regexp_replace(path, '/$', '') AS p,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''), ip, 'unknown') AS client
  FROM request_log)
SELECT minute,
       CASE WHEN p = '/api/products/categories/all' THEN p
            WHEN starts_with(p, '/api/products/') THEN '/api/products/*'
            WHEN starts_with(p, '/api/reviews/') THEN '/api/reviews/*' ELSE p END AS route,
       count(DISTINCT request_id) AS requests, count(DISTINCT client) AS clients
FROM h GROUP BY 1, 2
