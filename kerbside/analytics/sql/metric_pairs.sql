-- For every booking, and once for no booking, the values of all ordered pairs of metrics.
WITH listed AS (
    SELECT *,
           ['booking_value', 'ride_distance', 'avg_vtat', 'avg_ctat', 'customer_rating'] AS names,
           [booking_value, ride_distance, avg_vtat, avg_ctat, customer_rating]::DOUBLE[] AS numbers
    FROM (SELECT * FROM bookings UNION ALL BY NAME SELECT NULL AS booking_id)
)
SELECT *, unnest(names) AS metric_b, unnest(numbers) AS b
FROM (SELECT *, unnest(names) AS metric_a, unnest(numbers) AS a FROM listed)
