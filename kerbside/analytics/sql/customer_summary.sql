WITH counted AS (
    SELECT *, count(vehicle_type_name) OVER (PARTITION BY customer_id, vehicle_type_name) AS uses
    FROM (${named_bookings})
)
SELECT customer_id, count(*) AS booking_count, count(*) FILTER (completed) AS completed_count,
       count(*) FILTER (cancelled_by = 'CUSTOMER') AS own_cancellations,
       coalesce(sum(booking_value), 0)::DOUBLE AS total_spend, avg(customer_rating) AS avg_rating,
       min(booking_date) AS first_date, max(booking_date) AS last_date,
       count(DISTINCT booking_date) AS active_days,
       first(vehicle_type_name ORDER BY uses DESC, vehicle_type_name) AS favourite_vehicle
FROM counted
WHERE customer_id IS NOT NULL
GROUP BY customer_id
