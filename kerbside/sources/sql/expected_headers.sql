SELECT * FROM (VALUES
    ('booking_id', 'Booking ID', 1),
    ('booking_date', 'Date', 5),
    ('booking_time', 'Time', 6),
    ('booking_status', 'Booking Status', 4),
    ('customer_id', 'Customer ID', 2),
    ('vehicle_type', 'Vehicle Type', 3),
    ('pickup_location', 'Pickup Location', NULL),
    ('drop_location', 'Drop Location', NULL),
    ('avg_vtat', 'Avg VTAT', NULL),
    ('avg_ctat', 'Avg CTAT', NULL),
    ('cancelled_rides_by_customer', 'Cancelled Rides by Customer', NULL),
    ('reason_for_cancelling_by_customer', 'Reason for cancelling by Customer', NULL),
    ('cancelled_rides_by_driver', 'Cancelled Rides by Driver', NULL),
    ('driver_cancellation_reason', 'Driver Cancellation Reason', NULL),
    ('incomplete_rides', 'Incomplete Rides', NULL),
    ('incomplete_rides_reason', 'Incomplete Rides Reason', NULL),
    ('booking_value', 'Booking Value', NULL),
    ('ride_distance', 'Ride Distance', NULL),
    ('driver_ratings', 'Driver Ratings', NULL),
    ('customer_rating', 'Customer Rating', NULL),
    ('payment_method', 'Payment Method', NULL)
) AS expected(field, header, required_no)
