WITH priced AS (
    SELECT *, if(completed, booking_value, NULL) AS price,
           avg(price) OVER (PARTITION BY pickup_name, vehicle_type_name) AS of_segment,
           avg(price) OVER (PARTITION BY vehicle_type_name) AS of_vehicle,
           avg(price) OVER () AS overall
    FROM (${named_bookings})
)
SELECT pickup_name AS location_name, vehicle_type_name, count(*) AS cancellation_count,
       if(of_segment IS NULL, if(of_vehicle IS NULL, 'overall', 'vehicle'), 'segment') AS basis,
       coalesce(of_segment, of_vehicle, overall, 0) AS avg_completed_value,
       cancellation_count * avg_completed_value AS estimated_lost_revenue
FROM priced
WHERE cancelled_by IS NOT NULL AND pickup_name IS NOT NULL AND vehicle_type_name IS NOT NULL
GROUP BY pickup_name, vehicle_type_name, of_segment, of_vehicle, overall
