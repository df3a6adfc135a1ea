-- Every booking with its names, its moment and its events.
SELECT
    b.*,
    status_name,
    vehicle_type_name,
    pickup.location_name AS pickup_name,
    destination.location_name AS drop_name,
    method_name,
    status_name IS NOT DISTINCT FROM 'Completed' AS completed,
    CASE WHEN regexp_full_match(booking_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN booking_date + try_cast(booking_time AS TIME) END AS booked_at,
    c.cancelled_by,
    cr.reason_description AS cancellation_reason,
    i.booking_id IS NOT NULL AS is_incomplete,
    ir.reason_description AS incomplete_reason
FROM bookings b
LEFT JOIN booking_statuses USING (status_id)
LEFT JOIN vehicle_types USING (vehicle_type_id)
LEFT JOIN payment_methods USING (payment_method_id)
LEFT JOIN locations pickup ON pickup.location_id = pickup_location_id
LEFT JOIN locations destination ON destination.location_id = drop_location_id
LEFT JOIN cancellations c ON c.booking_id = b.booking_id
LEFT JOIN ride_reasons cr ON cr.reason_id = c.reason_id AND cr.reason_kind = 'cancellation'
LEFT JOIN incomplete_rides i ON i.booking_id = b.booking_id
LEFT JOIN ride_reasons ir ON ir.reason_id = i.reason_id AND ir.reason_kind = 'incomplete'
