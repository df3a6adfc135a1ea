SELECT booking_id, booking_date, booked_at, customer_id, status_name, vehicle_type_name,
       pickup_name, drop_name, method_name, booking_value, ride_distance, cancelled_by,
       cancellation_reason, is_incomplete, incomplete_reason
FROM (${named_bookings})
