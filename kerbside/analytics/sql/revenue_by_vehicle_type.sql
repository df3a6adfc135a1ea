SELECT vehicle_type_name, sum(booking_value)::DOUBLE AS revenue, count(*) AS ride_count,
       (row_number() OVER (ORDER BY sum(booking_value) DESC NULLS FIRST, vehicle_type_name))::INT
           AS sort_order
FROM bookings JOIN vehicle_types USING (vehicle_type_id)
GROUP BY vehicle_type_name
