
-- Intents whose provider events and stored payments disagree, one row per issue.
WITH ev AS (
  SELECT event_id, arg_min(event_type, received_at) AS type, arg_min(created_at, received_at) AS created_at,
         arg_min(payload, received_at) AS payload
  FROM payment_events WHERE json_valid(payload) GROUP BY event_id),
e AS (
  SELECT type, created_at, TRY_CAST(payload->>'$.object.metadata.total_eur' AS DECIMAL(20,4)) AS total,
         CASE WHEN starts_with(type, 'payment_intent.') THEN payload->>'$.object.id'
              WHEN starts_with(type, 'charge.') THEN payload->>'$.object.payment_intent' END AS intent_id
  FROM ev),
taken AS (SELECT * FROM e WHERE type = 'payment_intent.succeeded' AND intent_id IS NOT NULL),
p AS (SELECT payment_intent_id AS intent_id, status, amount_eur FROM payments WHERE payment_intent_id IS NOT NULL),
issues AS (
  SELECT intent_id, 'missing_payment' AS issue FROM taken ANTI JOIN p USING (intent_id)
  UNION SELECT intent_id, 'not_settled' FROM taken JOIN p USING (intent_id) WHERE status IS NULL OR status IN ('pending', 'failed')
  UNION SELECT intent_id, 'amount_differs' FROM taken JOIN p USING (intent_id) WHERE total <> amount_eur
  UNION SELECT intent_id, 'refund_missing' FROM e JOIN p USING (intent_id)
    WHERE type = 'charge.refunded' AND (status IS NULL OR status NOT IN ('refunded', 'partially_refunded'))
  UNION SELECT intent_id, 'no_event' FROM p ANTI JOIN taken USING (intent_id)
    WHERE status IN ('succeeded', 'refunded', 'partially_refunded'))
SELECT intent_id, issue, (SELECT min(created_at) FROM e WHERE e.intent_id = issues.intent_id) AS first_event_at FROM issues
