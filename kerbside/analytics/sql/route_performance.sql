SELECT pickup_name, drop_name, count(*) AS booking_count,
       count(*) FILTER (completed) AS completed_count, count(cancelled_by) AS cancelled_count,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue,
       avg(ride_distance) FILTER (completed) AS avg_distance,
       median(avg_ctat::DOUBLE) FILTER (completed) AS median_trip_minutes
FROM (${named_bookings})
WHERE pickup_name IS NOT NULL AND drop_name IS NOT NULL
GROUP BY pickup_name, drop_name
