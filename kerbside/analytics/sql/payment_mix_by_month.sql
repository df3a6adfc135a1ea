WITH months AS (
    SELECT date_trunc('month', booking_date)::DATE AS month_start, method_name,
           count(*) AS paid_rides, sum(booking_value) AS earned
    FROM (${named_bookings})
    WHERE booking_date IS NOT NULL AND booking_value IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, m.method_name, m.paid_rides, m.earned::DOUBLE AS revenue,
       100 * m.earned::DOUBLE / nullif(sum(m.earned) OVER (PARTITION BY m.month_start), 0)
           AS share_percent,
       p.earned::DOUBLE AS previous_revenue,
       100 * (m.earned - p.earned)::DOUBLE / nullif(p.earned, 0) AS growth_percent
FROM months m
LEFT JOIN months p ON p.method_name IS NOT DISTINCT FROM m.method_name
                  AND p.month_start = m.month_start - INTERVAL 1 MONTH
