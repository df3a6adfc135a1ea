SELECT location_name, sum(booking_value)::DOUBLE AS revenue, count(*) AS ride_count,
       (row_number() OVER (ORDER BY sum(booking_value) DESC NULLS FIRST, location_name))::INT
           AS sort_order
FROM bookings JOIN locations ON location_id = pickup_location_id
GROUP BY location_name
QUALIFY sort_order <= 25
