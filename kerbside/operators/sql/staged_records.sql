-- Over a relation "records": the first valid record of each booking in each file, cleaned.
SELECT
    row_id,
    file_name,
    booking_id.as_id AS booking_id,
    booking_date.as_date AS booking_date,
    booking_time.as_time AS booking_time,
    booking_status.as_label AS booking_status,
    customer_id.as_id AS customer_id,
    vehicle_type.as_label AS vehicle_type,
    pickup_location.as_label AS pickup_location,
    drop_location.as_label AS drop_location,
    avg_vtat.as_amount AS avg_vtat,
    avg_ctat.as_amount AS avg_ctat,
    cancelled_rides_by_customer.as_flag AS cancelled_rides_by_customer,
    reason_for_cancelling_by_customer.as_label AS reason_for_cancelling_by_customer,
    cancelled_rides_by_driver.as_flag AS cancelled_rides_by_driver,
    driver_cancellation_reason.as_label AS driver_cancellation_reason,
    incomplete_rides.as_flag AS incomplete_rides,
    incomplete_rides_reason.as_label AS incomplete_rides_reason,
    booking_value.as_amount AS booking_value,
    ride_distance.as_amount AS ride_distance,
    driver_ratings.as_amount::DECIMAL(3, 2) AS driver_ratings,
    customer_rating.as_amount::DECIMAL(3, 2) AS customer_rating,
    payment_method.as_label AS payment_method
FROM (${checked_records}) checked
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, checked.booking_id.as_id ORDER BY row_id) = 1
