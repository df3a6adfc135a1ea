SELECT booking_id, cancelled_by, reason_description, reason_description NOT IN (
    SELECT reason_description FROM ride_reasons WHERE reason_kind = 'cancellation') AS new_reason
FROM (${cancellation_offers}) ANTI JOIN cancellations USING (booking_id)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY cancelled_by, ingestion_ts) = 1
