WITH newest AS (
    SELECT * EXCLUDE (ingestion_ts) FROM (${staged_versions})
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY booking_id)
),
stored AS (
    SELECT booking_id, booking_date, booking_time, customer_id, status_name, vehicle_type_name,
           pickup_name, drop_name, method_name, avg_vtat, avg_ctat, booking_value, ride_distance,
           driver_rating, customer_rating
    FROM (${named_bookings})
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM stored)
SELECT booking_id, action, booking_date, customer_id, status_name, vehicle_type_name, pickup_name,
       booking_value, ride_distance
FROM (
    SELECT *, if(booking_id IN (SELECT booking_id FROM stored), 'updated', 'inserted') AS action
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (booking_id)
)
