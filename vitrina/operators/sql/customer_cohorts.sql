-- Customers, orders and revenue of each month since a cohort's first purchase.
WITH o AS (
  SELECT user_id, total_eur, CAST(date_trunc('month', created_at AT TIME ZONE 'Europe/Madrid') AS DATE) AS month
  FROM shop_orders
  WHERE status IN ('paid', 'processing', 'shipped', 'delivered') AND user_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM o GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS customers, count(*) AS orders, CAST(sum(total_eur) AS DECIMAL(22, 2)) AS revenue
FROM o JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, months_since
