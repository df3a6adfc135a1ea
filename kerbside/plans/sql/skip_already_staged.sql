SELECT
    row_id,
    booking_id,
    CASE WHEN booking_id IS NULL THEN 'no_id'
         WHEN booking_id IN (SELECT booking_id FROM bookings) THEN 'in_core'
         WHEN first_staged_at IS NOT NULL THEN 'in_staging'
         WHEN row_id > min(row_id) OVER (PARTITION BY booking_id) THEN 'repeat'
         ELSE 'new' END AS state,
    first_staged_at
FROM (${clean_rides})
LEFT JOIN (SELECT booking_id, min(ingestion_ts) AS first_staged_at FROM stg_rides GROUP BY ALL)
    USING (booking_id)
