WITH b AS (${named_bookings}),
checks(check_name, checked_rows, matching) AS (
    SELECT 'bookings.status_id', count(status_id), count(status_name) FROM b
    UNION ALL
    SELECT 'bookings.vehicle_type_id', count(vehicle_type_id), count(vehicle_type_name) FROM b
    UNION ALL
    SELECT 'bookings.pickup_location_id', count(pickup_location_id), count(pickup_name) FROM b
    UNION ALL
    SELECT 'bookings.drop_location_id', count(drop_location_id), count(drop_name) FROM b
    UNION ALL
    SELECT 'bookings.payment_method_id', count(payment_method_id), count(method_name) FROM b
    UNION ALL
    SELECT 'cancellations.booking_id', count(*),
           count(*) FILTER (booking_id IN (SELECT booking_id FROM bookings))
    FROM cancellations
    UNION ALL
    SELECT 'incomplete_rides.booking_id', count(*),
           count(*) FILTER (booking_id IN (SELECT booking_id FROM bookings))
    FROM incomplete_rides
    UNION ALL
    SELECT 'cancellations.reason_id', count(reason_id), count(*) FILTER (reason_id IN (
        SELECT reason_id FROM ride_reasons WHERE reason_kind = 'cancellation'))
    FROM cancellations
    UNION ALL
    SELECT 'incomplete_rides.reason_id', count(reason_id), count(*) FILTER (reason_id IN (
        SELECT reason_id FROM ride_reasons WHERE reason_kind = 'incomplete'))
    FROM incomplete_rides
    UNION ALL
    SELECT 'cancellations.cancelled_by', count(*),
           count(*) FILTER (cancelled_by IN ('CUSTOMER', 'DRIVER'))
    FROM cancellations
    UNION ALL
    SELECT 'cancelled_and_incomplete', count(*),
           count(*) FILTER (booking_id NOT IN (SELECT booking_id FROM incomplete_rides))
    FROM cancellations
)
SELECT check_name, checked_rows, checked_rows - matching AS violations, violations = 0 AS passed
FROM checks
