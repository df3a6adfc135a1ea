WITH cancellation_reasons AS (SELECT * FROM ride_reasons WHERE reason_kind = 'cancellation'),
incomplete_reasons AS (SELECT * FROM ride_reasons WHERE reason_kind = 'incomplete'),
customers AS (SELECT DISTINCT customer_id FROM bookings WHERE customer_id IS NOT NULL),
checks(check_name, checked_rows, different) AS (
    SELECT 'booking_statuses.status_id', count(*), count(DISTINCT status_id)
    FROM booking_statuses
    UNION ALL
    SELECT 'booking_statuses.status_name', count(*), count(DISTINCT status_name)
    FROM booking_statuses
    UNION ALL
    SELECT 'vehicle_types.vehicle_type_id', count(*), count(DISTINCT vehicle_type_id)
    FROM vehicle_types
    UNION ALL
    SELECT 'vehicle_types.vehicle_type_name', count(*), count(DISTINCT vehicle_type_name)
    FROM vehicle_types
    UNION ALL
    SELECT 'locations.location_id', count(*), count(DISTINCT location_id)
    FROM locations
    UNION ALL
    SELECT 'locations.location_name', count(*), count(DISTINCT location_name)
    FROM locations
    UNION ALL
    SELECT 'payment_methods.payment_method_id', count(*), count(DISTINCT payment_method_id)
    FROM payment_methods
    UNION ALL
    SELECT 'payment_methods.method_name', count(*), count(DISTINCT method_name)
    FROM payment_methods
    UNION ALL
    SELECT 'cancellation_reasons.reason_id', count(*), count(DISTINCT reason_id)
    FROM cancellation_reasons
    UNION ALL
    SELECT 'cancellation_reasons.reason_description', count(*), count(DISTINCT reason_description)
    FROM cancellation_reasons
    UNION ALL
    SELECT 'incomplete_reasons.reason_id', count(*), count(DISTINCT reason_id)
    FROM incomplete_reasons
    UNION ALL
    SELECT 'incomplete_reasons.reason_description', count(*), count(DISTINCT reason_description)
    FROM incomplete_reasons
    UNION ALL
    SELECT 'customers.customer_id', count(*), count(DISTINCT customer_id)
    FROM customers
    UNION ALL
    SELECT 'bookings.booking_id', count(*), count(DISTINCT booking_id)
    FROM bookings
    UNION ALL
    SELECT 'cancellations.booking_id', count(*), count(DISTINCT booking_id)
    FROM cancellations
    UNION ALL
    SELECT 'incomplete_rides.booking_id', count(*), count(DISTINCT booking_id)
    FROM incomplete_rides
)
SELECT check_name, checked_rows, checked_rows - different AS violations, violations = 0 AS passed
FROM checks
