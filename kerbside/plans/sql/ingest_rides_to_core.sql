SELECT
    booking_id,
    booking_date,
    customer_id,
    booking_status AS status_name,
    vehicle_type AS vehicle_type_name,
    pickup_location AS pickup_name,
    drop_location AS drop_name,
    payment_method AS method_name,
    booking_value,
    min(CASE WHEN cancelled_rides_by_customer = 1 AND reason_for_cancelling_by_customer IS NOT NULL
             THEN 'CUSTOMER'
             WHEN cancelled_rides_by_driver = 1 AND driver_cancellation_reason IS NOT NULL
             THEN 'DRIVER' END) OVER booking AS cancelled_by,
    bool_or(incomplete_rides = 1 AND incomplete_rides_reason IS NOT NULL) OVER booking
        AS is_incomplete
FROM (${ingest_rides_to_staging})
WINDOW booking AS (PARTITION BY booking_id)
QUALIFY row_id = min(row_id) OVER booking
