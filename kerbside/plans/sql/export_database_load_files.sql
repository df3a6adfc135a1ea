WITH checked AS (
    SELECT *, (status_id IS NULL) = (status_name IS NULL)
          AND (vehicle_type_id IS NULL) = (vehicle_type_name IS NULL)
          AND (pickup_location_id IS NULL) = (pickup_name IS NULL)
          AND (drop_location_id IS NULL) = (drop_name IS NULL)
          AND (payment_method_id IS NULL) = (method_name IS NULL) AS sound
    FROM (${named_bookings})
), judged AS (
    SELECT 'bookings' AS table_name, sound, booking_value FROM checked
    UNION ALL
    SELECT 'cancellations', sound AND c.cancelled_by IN ('CUSTOMER', 'DRIVER')
           AND (reason_id IS NULL) = (cancellation_reason IS NULL), NULL
    FROM cancellations c LEFT JOIN checked USING (booking_id)
    UNION ALL
    SELECT 'incomplete_rides', sound AND (reason_id IS NULL) = (incomplete_reason IS NULL), NULL
    FROM incomplete_rides LEFT JOIN checked USING (booking_id)
    UNION ALL SELECT 'stg_rides', true, booking_value FROM stg_rides
    UNION ALL SELECT 'stg_rejects', true, NULL FROM (${checked_rides}) WHERE reject_reason IS NOT NULL
    UNION ALL SELECT target_table, true, NULL FROM (${route_log_records})
), counted AS (
    SELECT table_name, count(*) FILTER (sound IS NOT TRUE) AS withheld,
           count(*) FILTER (sound) AS exported, sum(booking_value) FILTER (sound) AS amount
    FROM judged GROUP BY table_name
)
SELECT table_name, coalesce(withheld, 0) AS withheld_rows,
       coalesce(exported, row_count) AS exported_rows, amount::DOUBLE AS value_sum
FROM (${warehouse_setup}) LEFT JOIN counted USING (table_name)
