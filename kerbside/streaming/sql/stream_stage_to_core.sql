WITH offered AS (
    SELECT booking_id, first(cancelled_by ORDER BY ingestion_ts, cancelled_by) AS side
    FROM (${cancellation_offers})
    GROUP BY booking_id
)
SELECT booking_id, booking_date, customer_id, status_name, vehicle_type_name, pickup_name,
       booking_value, coalesce(cancellations.cancelled_by, side) AS cancelled_by,
       booking_id IN (SELECT booking_id FROM incomplete_rides
                      UNION SELECT booking_id FROM (${new_incomplete_rides})) AS is_incomplete
FROM (${new_bookings})
LEFT JOIN cancellations USING (booking_id)
LEFT JOIN offered USING (booking_id)
