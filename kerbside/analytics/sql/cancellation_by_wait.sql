SELECT vehicle_type_name, least(floor(avg_vtat / 3) * 3, 30)::INT AS wait_from,
       count(*) AS booking_count,
       count(*) FILTER (cancelled_by = 'CUSTOMER') AS customer_cancelled,
       count(*) FILTER (cancelled_by = 'DRIVER') AS driver_cancelled,
       (customer_cancelled + driver_cancelled) / booking_count AS cancel_rate,
       avg(driver_rating) AS avg_driver_rating
FROM (${named_bookings})
WHERE vehicle_type_name IS NOT NULL AND avg_vtat >= 0
GROUP BY vehicle_type_name, wait_from
