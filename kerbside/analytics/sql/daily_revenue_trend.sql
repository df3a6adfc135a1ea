WITH rides AS (SELECT * FROM bookings JOIN vehicle_types USING (vehicle_type_id)),
calendar AS (
    SELECT vehicle_type_name, unnest(
        generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY))::DATE AS booking_date
    FROM rides
    GROUP BY vehicle_type_name
),
days AS (
    SELECT vehicle_type_name, booking_date, count(booking_id) AS booking_count,
           coalesce(sum(booking_value), 0) AS earned
    FROM calendar LEFT JOIN rides USING (vehicle_type_name, booking_date)
    GROUP BY ALL
)
SELECT vehicle_type_name, booking_date, booking_count, earned::DOUBLE AS revenue,
       avg(earned) OVER (history ROWS 6 PRECEDING) AS avg_7_days,
       (sum(earned) OVER (PARTITION BY vehicle_type_name, year(booking_date)
                          ORDER BY booking_date))::DOUBLE AS year_to_date,
       (lag(earned, 364) OVER history)::DOUBLE AS revenue_year_before
FROM days
WINDOW history AS (PARTITION BY vehicle_type_name ORDER BY booking_date)
