WITH chosen AS (
    SELECT * FROM (${named_bookings})
    WHERE booking_date BETWEEN '2024-01-01' AND '2024-06-30'
      AND vehicle_type_name IN ('City Hatch', 'Trike', 'Family Van', 'Pilot Pod')
)
SELECT 'total_bookings' AS tile, 'all' AS label, count(*)::DOUBLE AS value FROM chosen
UNION ALL SELECT 'total_revenue', 'all', coalesce(sum(booking_value), 0) FROM chosen
UNION ALL SELECT 'avg_booking_value', 'all', if(count(*) = 0, 0, avg(booking_value)) FROM chosen
UNION ALL SELECT 'status_count', status_name, count(*) FROM chosen
          WHERE status_name IS NOT NULL GROUP BY status_name
UNION ALL SELECT 'vehicle_revenue', vehicle_type_name, coalesce(sum(booking_value), 0) FROM chosen
          GROUP BY vehicle_type_name
