WITH firsts AS (
    SELECT received_at, received_at::DATE - booking_date.as_date AS delay
    FROM (${checked_rides})
    WHERE booking_id.as_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY booking_id.as_id)
)
SELECT
    date_trunc('month', received_at)::DATE AS month_start,
    CASE WHEN delay > 30 THEN '31+' WHEN delay > 7 THEN '8-30' WHEN delay > 3 THEN '4-7'
         WHEN delay > 1 THEN '2-3' WHEN delay >= 0 THEN '0-1' WHEN delay < 0 THEN 'future'
         ELSE 'unknown' END AS delay_class,
    count(*) AS booking_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_percent,
    max(delay)::INT AS max_delay_days
FROM firsts
GROUP BY month_start, delay_class
