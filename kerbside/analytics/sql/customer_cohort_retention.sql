WITH rides AS (
    SELECT *, date_trunc('month', min(booking_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM (${named_bookings})
    WHERE completed AND customer_id IS NOT NULL AND booking_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM rides GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue
FROM rides JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
