WITH rides AS (
    SELECT booking_id, vehicle_type_id, floor(ride_distance)::INT AS whole_km, booking_value
    FROM (${named_bookings})
    WHERE completed AND booking_value IS NOT NULL
),
peers AS (
    SELECT vehicle_type_id, whole_km, count(*) AS peer_count,
           list(booking_value ORDER BY booking_value)[ceil(peer_count / 4)::INT] AS q1,
           list(booking_value ORDER BY booking_value)[ceil(3 * peer_count / 4)::INT] AS q3
    FROM rides
    GROUP BY vehicle_type_id, whole_km
)
SELECT *, if(booking_value < q1, 'low', 'high') AS side
FROM rides JOIN peers USING (vehicle_type_id, whole_km)
WHERE peer_count >= 10 AND booking_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
