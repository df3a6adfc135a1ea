SELECT booking_id, row_id, booking_date, booking_time, booking_status, customer_id, vehicle_type,
       pickup_location, booking_value, ride_distance
FROM (${ingest_rides_to_staging})
QUALIFY row_id = min(row_id) OVER (PARTITION BY booking_id)
