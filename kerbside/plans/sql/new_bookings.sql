SELECT * EXCLUDE (ingestion_ts)
FROM (${staged_versions}) ANTI JOIN bookings USING (booking_id)
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY booking_id)
