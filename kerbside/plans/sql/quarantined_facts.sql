-- The stored rejects, without their JSON text, whose spelling is free.
WITH records AS (SELECT *, []::VARCHAR[] AS lacking FROM raw_rides),
filled AS (SELECT row_id, count(text)::INT AS filled_fields FROM (${cleaned_cells}) GROUP BY row_id)
SELECT row_id, 'ride_bookings' AS source_name, reject_reason, booking_id.text AS raw_booking_id,
       pickup_location.text AS raw_pickup, filled_fields
FROM (${checked_records}) JOIN filled USING (row_id)
WHERE reject_reason IS NOT NULL
