WITH edges AS (${distance_edges}),
grid AS (SELECT *, unnest((SELECT list(edges) FROM edges), recursive := true) FROM vehicle_types)
SELECT vehicle_type_name, label AS distance_bucket, bucket_no, count(booking_id) AS ride_count,
       avg(booking_value) AS avg_value
FROM grid
LEFT JOIN bookings b
  ON b.vehicle_type_id = grid.vehicle_type_id AND ride_distance >= low AND ride_distance < high
GROUP BY ALL
