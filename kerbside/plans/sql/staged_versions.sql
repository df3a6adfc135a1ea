SELECT DISTINCT
    booking_id, booking_date, booking_time, customer_id, booking_status AS status_name,
    vehicle_type AS vehicle_type_name, pickup_location AS pickup_name, drop_location AS drop_name,
    payment_method AS method_name, avg_vtat, avg_ctat, booking_value, ride_distance,
    driver_ratings AS driver_rating, customer_rating, ingestion_ts
FROM stg_rides
WHERE booking_id IS NOT NULL
