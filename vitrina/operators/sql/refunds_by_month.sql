-- Refunds per Madrid month of the payment's last update, by refund status.
SELECT CAST(date_trunc('month', (updated_at AT TIME ZONE 'Europe/Madrid')) AS DATE) AS month, status,
       count(*) AS refunds,
       CAST(sum(coalesce(refund_amount_eur, 0)) AS DECIMAL(20,2)) AS refund_eur,
       CAST(sum(amount_eur) AS DECIMAL(20,2)) AS amount_eur
FROM payments WHERE status IN ('refunded', 'partially_refunded')
GROUP BY 1, 2
