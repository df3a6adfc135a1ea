SELECT pickup_name, drop_name, count(*) AS estimated_bookings,
       (sum(count(*)) OVER ())::BIGINT AS total_bookings
FROM (${named_bookings})
WHERE pickup_name IS NOT NULL AND drop_name IS NOT NULL
GROUP BY pickup_name, drop_name
QUALIFY 1000 * estimated_bookings >= total_bookings
