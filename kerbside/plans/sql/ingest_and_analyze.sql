SELECT vehicle_type_name, count(*) AS ride_count, count(*) FILTER (is_new) AS new_rides,
       sum(booking_value)::DOUBLE AS revenue
FROM (
    SELECT vehicle_type_name, booking_value, false AS is_new
    FROM bookings JOIN vehicle_types USING (vehicle_type_id)
    UNION ALL
    SELECT vehicle_type, booking_value, true
    FROM (${stream_ingest_rides}) ANTI JOIN bookings USING (booking_id)
)
WHERE vehicle_type_name IS NOT NULL
GROUP BY vehicle_type_name
