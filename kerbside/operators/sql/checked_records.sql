-- Over a relation "records": each field as a struct of its readings, and the record's faults.
-- Its column "lacking" lists the headers that the record's file does not have.
WITH cells AS (${cleaned_cells}),
wide AS (
    PIVOT (SELECT row_id, field, cells AS cell FROM cells) ON field IN (
        'booking_id', 'booking_date', 'booking_time', 'booking_status', 'customer_id',
        'vehicle_type', 'pickup_location', 'drop_location', 'avg_vtat', 'avg_ctat',
        'cancelled_rides_by_customer', 'reason_for_cancelling_by_customer',
        'cancelled_rides_by_driver', 'driver_cancellation_reason', 'incomplete_rides',
        'incomplete_rides_reason', 'booking_value', 'ride_distance', 'driver_ratings',
        'customer_rating', 'payment_method'
    ) USING any_value(cell) GROUP BY row_id
)
SELECT
    wide.*,
    records.file_name,
    records.received_at,
    wide.booking_status.as_label = 'Completed' AS completed,
    wide.cancelled_rides_by_customer.as_number IS NOT DISTINCT FROM 1 AS by_customer,
    wide.cancelled_rides_by_driver.as_number IS NOT DISTINCT FROM 1 AS by_driver,
    nullif(concat_ws('; ',
        if(booking_id.text IS NULL, 'Booking ID is NULL', NULL),
        if(customer_id.text IS NULL, 'Customer ID is NULL', NULL),
        if(vehicle_type.text IS NULL, 'Vehicle Type is NULL', NULL),
        if(booking_status.text IS NULL, 'Booking Status is NULL', NULL),
        if(booking_date.text IS NULL, 'Date is NULL', NULL),
        if(booking_time.text IS NULL, 'Time is NULL', NULL),
        if(completed AND booking_value.as_number IS NULL AND 'Booking Value' NOT IN lacking,
           'Booking Value required for completed rides', NULL),
        if(completed AND ride_distance.as_number IS NULL AND 'Ride Distance' NOT IN lacking,
           'Ride Distance required for completed rides', NULL),
        if(driver_ratings.as_number NOT BETWEEN 1 AND 5,
           'Driver Ratings outside allowed range 1.0-5.0', NULL),
        if(customer_rating.as_number NOT BETWEEN 1 AND 5,
           'Customer Rating outside allowed range 1.0-5.0', NULL),
        if(booking_value.as_number < 0, 'Booking Value cannot be negative', NULL),
        if(ride_distance.as_number < 0, 'Ride Distance cannot be negative', NULL),
        if(avg_vtat.as_number < 0, 'Avg VTAT cannot be negative', NULL),
        if(avg_ctat.as_number < 0, 'Avg CTAT cannot be negative', NULL),
        if(by_customer AND by_driver, 'Both customer and driver cancellation flags set', NULL),
        if(reason_for_cancelling_by_customer.text IS NOT NULL AND NOT by_customer,
           'Customer cancellation reason provided but flag not set', NULL),
        if(driver_cancellation_reason.text IS NOT NULL AND NOT by_driver,
           'Driver cancellation reason provided but flag not set', NULL),
        if(incomplete_rides.as_number = 1 AND (by_customer OR by_driver),
           'Ride cannot be both cancelled and incomplete', NULL)
    ), '') AS reject_reason
FROM wide
JOIN (SELECT row_id, file_name, received_at, lacking FROM records) records USING (row_id)
