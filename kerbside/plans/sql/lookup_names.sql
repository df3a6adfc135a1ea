-- The lookups after a load, without the ids of new names, which are free.
WITH known(lookup_table, name, existing_id) AS (
    SELECT 'booking_statuses', status_name, status_id FROM booking_statuses
    UNION ALL SELECT 'vehicle_types', vehicle_type_name, vehicle_type_id FROM vehicle_types
    UNION ALL SELECT 'payment_methods', method_name, payment_method_id FROM payment_methods
    UNION ALL SELECT 'locations', location_name, location_id FROM locations
    UNION ALL SELECT reason_kind || '_reasons', reason_description, reason_id FROM ride_reasons
              WHERE reason_kind IN ('cancellation', 'incomplete')
),
staged(lookup_table, name) AS (
    SELECT 'booking_statuses', booking_status FROM stg_rides
    UNION SELECT 'vehicle_types', vehicle_type FROM stg_rides
    UNION SELECT 'payment_methods', payment_method FROM stg_rides
    UNION SELECT 'locations', unnest([pickup_location, drop_location]) FROM stg_rides
    UNION SELECT 'cancellation_reasons', reason_for_cancelling_by_customer FROM stg_rides
    UNION SELECT 'cancellation_reasons', driver_cancellation_reason FROM stg_rides
    UNION SELECT 'incomplete_reasons', incomplete_rides_reason FROM stg_rides
)
SELECT lookup_table, name, existing_id IS NULL AS is_new, existing_id
FROM known FULL JOIN staged USING (lookup_table, name)
WHERE name IS NOT NULL
