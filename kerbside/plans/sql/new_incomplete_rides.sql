SELECT booking_id, incomplete_rides_reason AS reason_description, incomplete_rides_reason NOT IN (
    SELECT reason_description FROM ride_reasons WHERE reason_kind = 'incomplete') AS new_reason
FROM stg_rides ANTI JOIN incomplete_rides stored USING (booking_id)
WHERE booking_id IS NOT NULL AND incomplete_rides = 1 AND incomplete_rides_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_ts) = 1
