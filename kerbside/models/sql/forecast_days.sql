-- The days of the forecast with their counted figures; the forecast itself is free.
WITH rides AS (SELECT * FROM bookings JOIN vehicle_types USING (vehicle_type_id)),
days AS (
    SELECT DISTINCT vehicle_type_name, unnest(range(28))::INT AS ahead
    FROM rides
    WHERE booking_date <= '2024-09-02'
)
SELECT vehicle_type_name, DATE '2024-09-03' + ahead AS forecast_date,
       count(*) FILTER (booking_date = DATE '2024-09-03' + ahead) AS actual_bookings,
       count(*) FILTER (booking_date = DATE '2024-08-27' + ahead % 7) AS last_week_bookings
FROM days JOIN rides USING (vehicle_type_name)
GROUP BY vehicle_type_name, ahead
