WITH rides AS (
    SELECT booking_date, status_name, vehicle_type_name, booking_value, false AS is_new
    FROM (${named_bookings})
    UNION ALL
    SELECT booking_date, status_name, vehicle_type_name, booking_value, true FROM (${new_bookings})
), requests(request_no, by_date, from_cache, sees_new) AS (
    VALUES (1, true, false, false), (2, true, true, false), (3, false, false, true),
           (4, true, false, true), (5, false, true, true)
), chosen AS (
    SELECT * FROM rides JOIN requests
    ON (sees_new OR NOT is_new) AND if(by_date, booking_date >= '2024-07-01', status_name = 'Completed')
), tiles AS (
    SELECT request_no, 'status_count' AS tile, status_name AS label, from_cache,
           count(*)::DOUBLE AS value
    FROM chosen GROUP BY ALL
    UNION ALL
    SELECT request_no, 'vehicle_revenue', vehicle_type_name, from_cache,
           coalesce(sum(booking_value), 0)::DOUBLE
    FROM chosen GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY request_no, tile ORDER BY value DESC, label)::INT sort_order
FROM tiles
WHERE label IS NOT NULL
