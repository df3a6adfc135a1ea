SELECT 'stg_rides' AS table_name, 'staging' AS layer, count(*) AS row_count FROM stg_rides
UNION ALL SELECT unnest(['stg_rejects', 'error_log', 'data_log']), 'staging', 0
UNION ALL SELECT 'bookings', 'core', count(*) FROM bookings
UNION ALL SELECT 'customers', 'core', count(DISTINCT customer_id) FROM bookings
UNION ALL SELECT 'cancellations', 'core', count(*) FROM cancellations
UNION ALL SELECT 'incomplete_rides', 'core', count(*) FROM incomplete_rides
UNION ALL SELECT 'booking_statuses', 'core', count(*) FROM booking_statuses
UNION ALL SELECT 'vehicle_types', 'core', count(*) FROM vehicle_types
UNION ALL SELECT 'locations', 'core', count(*) FROM locations
UNION ALL SELECT 'payment_methods', 'core', count(*) FROM payment_methods
UNION ALL SELECT 'cancellation_reasons', 'core', count(*) FROM ride_reasons
          WHERE reason_kind = 'cancellation'
UNION ALL SELECT 'incomplete_reasons', 'core', count(*) FROM ride_reasons
          WHERE reason_kind = 'incomplete'
