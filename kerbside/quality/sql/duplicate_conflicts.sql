SELECT
    booking_id,
    count(*) AS copies,
    count(DISTINCT file_name) AS files,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    list_filter([
        if(count(DISTINCT [booking_date]) > 1, 'booking_date', NULL),
        if(count(DISTINCT [booking_time]) > 1, 'booking_time', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [booking_status]) > 1, 'booking_status', NULL),
        if(count(DISTINCT [vehicle_type]) > 1, 'vehicle_type', NULL),
        if(count(DISTINCT [booking_value]) > 1, 'booking_value', NULL),
        if(count(DISTINCT [ride_distance]) > 1, 'ride_distance', NULL)
    ], lambda name: name IS NOT NULL) AS conflicting_fields
FROM (${clean_rides}) JOIN (SELECT row_id, file_name FROM raw_rides) USING (row_id)
WHERE booking_id <> ''
GROUP BY booking_id
HAVING copies > 1
