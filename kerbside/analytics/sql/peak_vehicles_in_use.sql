WITH rides AS (
    SELECT vehicle_type_name, booked_at AS start,
           booked_at + to_milliseconds(((greatest(avg_vtat, 0) + avg_ctat) * 60000)::BIGINT) AS stop
    FROM (${named_bookings})
    WHERE vehicle_type_name IS NOT NULL AND booked_at IS NOT NULL AND avg_ctat > 0
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', start), stop, INTERVAL 1 HOUR)) AS hour_start
    FROM rides
), parts AS (
    SELECT vehicle_type_name, hour_start, greatest(start, hour_start) AS start,
           least(stop, hour_start + INTERVAL 1 HOUR) AS stop
    FROM hours
)
SELECT vehicle_type_name, hour_start, count(*) AS active_rides,
       max((SELECT count(*) FROM parts other
            WHERE other.vehicle_type_name = own.vehicle_type_name
              AND other.hour_start = own.hour_start
              AND other.start <= own.start AND own.start < other.stop)) AS peak_vehicles,
       sum(epoch_ms(stop) - epoch_ms(start)) / 60000 AS busy_minutes
FROM parts own
GROUP BY vehicle_type_name, hour_start
