-- New paid orders for succeeded intents without a payment row; the order id is derived from the intent id.
WITH ev AS (
  SELECT json_extract_string(payload, '$.object.id') AS intent_id,
         arg_min(payload, (created_at, event_id)) AS payload
  FROM payment_events WHERE event_type = 'payment_intent.succeeded' AND json_valid(payload)
  GROUP BY 1),
m AS (
  SELECT intent_id, payload->'$.object.metadata' AS md FROM ev
  WHERE intent_id IS NOT NULL
    AND intent_id NOT IN (SELECT payment_intent_id FROM payments WHERE payment_intent_id IS NOT NULL)),
v AS (
  SELECT intent_id,
         CAST(md->>'total_eur' AS DECIMAL(10,2)) AS total, CAST(md->>'shipping_eur' AS DECIMAL(10,2)) AS shipping,
         CAST(md->>'discount_eur' AS DECIMAL(10,2)) AS discount, md->>'currency' AS currency,
         CAST(md->>'exchange_rate' AS DECIMAL(10,6)) AS rate, nullif(md->>'coupon_id', '') AS coupon_id,
         nullif(md->>'coupon_code', '') AS coupon_code,
         CAST(md->>'items_compact' AS JSON) AS compact, CAST(md->>'items_json' AS JSON) AS legacy
  FROM m)
SELECT intent_id, CAST(('0x' || substr(md5('intent-order#' || intent_id), 1, 15)) AS BIGINT) AS order_id, 'paid' AS status, CAST(total - shipping + discount AS DECIMAL(12,2)) AS subtotal_eur,
       shipping AS shipping_eur, discount AS discount_eur, total AS total_eur, currency, rate AS exchange_rate,
       CAST(round(total * rate, 2) AS DECIMAL(12,2)) AS total_customer_currency, CAST(coupon_id AS BIGINT) AS coupon_id,
       coupon_code,
       CAST(CASE WHEN compact IS NOT NULL THEN json_array_length(compact) ELSE coalesce(json_array_length(legacy), 0) END AS INTEGER) AS line_count,
       CAST(CASE WHEN compact IS NOT NULL
                 THEN coalesce((SELECT sum(CAST(x->>'qty' AS BIGINT)) FROM unnest(CAST(compact AS JSON[])) t(x)), 0)
                 ELSE coalesce((SELECT sum(CAST(x->>'quantity' AS BIGINT)) FROM unnest(CAST(legacy AS JSON[])) t(x)), 0) END AS BIGINT) AS units
FROM v
