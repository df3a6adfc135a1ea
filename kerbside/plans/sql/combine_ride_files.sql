WITH lines AS (${split_lines}),
named AS (
    SELECT line.line_id, line.file_name, line.cells,
           list_transform(coalesce(line.headers, top.headers), lambda h: lower(h)) AS names
    FROM lines line
    LEFT JOIN lines top
      ON top.file_name = line.file_name AND top.line_no = 1 AND top.extension = '.csv'
    WHERE line.is_data AND len(line.cells) <= len(coalesce(line.headers, top.headers))
      AND line.file_name IN (SELECT file_name FROM (${file_admission_check}) WHERE accepted)
),
records AS (
    SELECT
        line_id AS row_id,
        file_name,
        NULL AS received_at,
        []::VARCHAR[] AS lacking,
        cells[list_position(names, 'booking id')] AS booking_id,
        cells[list_position(names, 'date')] AS booking_date,
        cells[list_position(names, 'time')] AS booking_time,
        cells[list_position(names, 'booking status')] AS booking_status,
        cells[list_position(names, 'customer id')] AS customer_id,
        cells[list_position(names, 'vehicle type')] AS vehicle_type,
        cells[list_position(names, 'pickup location')] AS pickup_location,
        cells[list_position(names, 'drop location')] AS drop_location,
        cells[list_position(names, 'avg vtat')] AS avg_vtat,
        cells[list_position(names, 'avg ctat')] AS avg_ctat,
        cells[list_position(names, 'cancelled rides by customer')] AS cancelled_rides_by_customer,
        cells[list_position(names, 'reason for cancelling by customer')]
            AS reason_for_cancelling_by_customer,
        cells[list_position(names, 'cancelled rides by driver')] AS cancelled_rides_by_driver,
        cells[list_position(names, 'driver cancellation reason')] AS driver_cancellation_reason,
        cells[list_position(names, 'incomplete rides')] AS incomplete_rides,
        cells[list_position(names, 'incomplete rides reason')] AS incomplete_rides_reason,
        cells[list_position(names, 'booking value')] AS booking_value,
        cells[list_position(names, 'ride distance')] AS ride_distance,
        cells[list_position(names, 'driver ratings')] AS driver_ratings,
        cells[list_position(names, 'customer rating')] AS customer_rating,
        cells[list_position(names, 'payment method')] AS payment_method
    FROM named
)
SELECT
    row_id AS line_id,
    file_name,
    booking_id.text AS booking_id,
    booking_date.text AS booking_date,
    booking_time.text AS booking_time,
    booking_status.text AS booking_status,
    customer_id.text AS customer_id,
    vehicle_type.text AS vehicle_type,
    pickup_location.text AS pickup_location,
    drop_location.text AS drop_location,
    avg_vtat.text AS avg_vtat,
    avg_ctat.text AS avg_ctat,
    cancelled_rides_by_customer.text AS cancelled_rides_by_customer,
    reason_for_cancelling_by_customer.text AS reason_for_cancelling_by_customer,
    cancelled_rides_by_driver.text AS cancelled_rides_by_driver,
    driver_cancellation_reason.text AS driver_cancellation_reason,
    incomplete_rides.text AS incomplete_rides,
    incomplete_rides_reason.text AS incomplete_rides_reason,
    booking_value.text AS booking_value,
    ride_distance.text AS ride_distance,
    driver_ratings.text AS driver_ratings,
    customer_rating.text AS customer_rating,
    payment_method.text AS payment_method
FROM (${checked_records})
