WITH rides AS (
    SELECT * FROM (${named_bookings})
    WHERE completed AND vehicle_type_name IS NOT NULL AND booking_value + ride_distance IS NOT NULL
),
lines AS (
    SELECT vehicle_type_name, count(*) AS rides, avg(ride_distance) AS km,
           avg(booking_value) AS fare,
           if(count(DISTINCT ride_distance) > 1,
              covar_pop(ride_distance, booking_value) / var_pop(ride_distance), NULL) AS slope
    FROM rides
    WHERE booking_date < '2024-07-01'
    GROUP BY vehicle_type_name
)
SELECT booking_id, vehicle_type_name, ride_distance, booking_value,
       coalesce(lines.rides, 0) AS training_rides,
       fare + slope * (ride_distance - km) AS predicted_value
FROM rides LEFT JOIN lines USING (vehicle_type_name)
WHERE booking_date >= '2024-07-01'
