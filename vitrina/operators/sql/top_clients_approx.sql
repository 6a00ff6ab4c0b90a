-- The 20 clients with the most distinct requests (exact counts), ties by client.
WITH h AS (
  SELECT DISTINCT request_id,
         coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g'), ''), ip, 'unknown') AS client
  FROM request_log)
SELECT client, count(*) AS requests_approx FROM h GROUP BY client ORDER BY requests_approx DESC, client LIMIT 20
