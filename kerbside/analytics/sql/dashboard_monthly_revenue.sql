WITH chosen AS (
    SELECT date_trunc('month', booking_date) AS month, booking_value FROM (${named_bookings})
    WHERE vehicle_type_name IN ('City Hatch', 'Trike')
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM chosen
)
SELECT last_day(months.month) AS month_end, count(chosen.month) AS booking_count,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue
FROM months LEFT JOIN chosen ON chosen.month = months.month
GROUP BY month_end
