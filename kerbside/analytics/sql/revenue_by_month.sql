SELECT month(booking_date)::INT AS month_no, monthname(booking_date) AS month_name,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue
FROM bookings
GROUP BY ALL
