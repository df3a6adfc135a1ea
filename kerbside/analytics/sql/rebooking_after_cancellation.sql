WITH timed AS (
    SELECT * FROM (${named_bookings})
    WHERE customer_id IS NOT NULL AND pickup_location_id IS NOT NULL AND booked_at IS NOT NULL
)
SELECT lost.booking_id, lost.cancelled_by, again.booking_id AS rebooking_id,
       date_diff('second', lost.booked_at, again.booked_at) AS seconds_later,
       coalesce(again.completed, false) AS recovered,
       if(again.completed, again.booking_value, NULL) AS recovered_value
FROM timed lost
LEFT JOIN timed again
  ON again.customer_id = lost.customer_id AND again.pickup_location_id = lost.pickup_location_id
 AND again.booked_at > lost.booked_at AND again.booked_at <= lost.booked_at + INTERVAL 30 MINUTES
WHERE lost.cancelled_by IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lost.booking_id ORDER BY again.booked_at, again.booking_id) = 1
