SELECT booking_id, booking_date, booking_value::DOUBLE AS booking_value,
       ride_distance::DOUBLE AS ride_distance, avg_vtat::DOUBLE AS avg_vtat,
       avg_ctat::DOUBLE AS avg_ctat, customer_rating::DOUBLE AS customer_rating,
       vehicle_type_name AS vehicle_type, status_name AS booking_status
FROM (${named_bookings})
