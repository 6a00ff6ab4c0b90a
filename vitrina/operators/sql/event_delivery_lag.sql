-- Webhook delivery audit per event type.
WITH e AS (
  SELECT event_type, event_id, count(*) AS n, min(received_at) AS first_at, arg_min(created_at, received_at) AS created
  FROM payment_events GROUP BY event_type, event_id)
SELECT event_type, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS events,
       count(*) FILTER (WHERE n > 1) AS redelivered,
       count(*) FILTER (WHERE epoch_us(first_at) - epoch_us(created) > 3600000000) AS late,
       max(CAST(floor((epoch_us(first_at) - epoch_us(created)) / 1000000.0) AS BIGINT)) AS max_lag_s
FROM e GROUP BY event_type
