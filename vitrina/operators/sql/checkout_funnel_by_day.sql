-- Checkouts started per Madrid day and where they ended.
SELECT CAST(checkout_started_at AT TIME ZONE 'Europe/Madrid' AS DATE) AS day, count(*) AS started,
       count(*) FILTER (WHERE status IN ('paid','processing','shipped','delivered')) AS converted,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status IN ('cancelled','refunded')) AS lost,
       CAST(coalesce(sum(total_eur) FILTER (WHERE status IN ('paid','processing','shipped','delivered')), 0) AS DECIMAL(20,2)) AS converted_revenue,
       CAST(((2 * 10000 * count(*) FILTER (WHERE status IN ('paid','processing','shipped','delivered')) + count(*)) // (2 * count(*))) / 10000.0 AS DECIMAL(5,4)) AS conversion
FROM shop_orders WHERE checkout_started_at IS NOT NULL GROUP BY 1
