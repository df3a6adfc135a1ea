SELECT * FROM (
    SELECT booking_id, 'CUSTOMER' AS cancelled_by,
           reason_for_cancelling_by_customer AS reason_description, ingestion_ts
    FROM stg_rides WHERE cancelled_rides_by_customer = 1
    UNION ALL
    SELECT booking_id, 'DRIVER', driver_cancellation_reason, ingestion_ts
    FROM stg_rides WHERE cancelled_rides_by_driver = 1
)
WHERE booking_id IS NOT NULL AND reason_description IS NOT NULL
