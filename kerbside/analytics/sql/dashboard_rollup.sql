SELECT grouping(month_start) = 1 AS all_months, grouping(vehicle_type_name) = 1 AS all_vehicles,
       grouping(status_name) = 1 AS all_statuses, month_start, vehicle_type_name AS vehicle_type,
       status_name AS booking_status, count(*) AS booking_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue, avg(booking_value) AS avg_value
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month_start FROM (${named_bookings}))
GROUP BY CUBE (month_start, vehicle_type_name, status_name)
HAVING count(*) > 0
