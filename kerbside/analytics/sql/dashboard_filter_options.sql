SELECT
    min(booking_date) AS min_date,
    max(booking_date) AS max_date,
    ARRAY(SELECT DISTINCT vehicle_type_name FROM vehicle_types ORDER BY 1) AS vehicle_types,
    ARRAY(SELECT DISTINCT status_name FROM booking_statuses ORDER BY 1) AS statuses
FROM bookings
