SELECT pickup_name AS location_name, isodow(booked_at)::INT AS weekday_no,
       hour(booked_at)::INT AS hour_no, count(*) AS booking_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_name) AS share_percent,
       avg(avg_vtat) AS avg_wait,
       row_number() OVER (PARTITION BY pickup_name
                          ORDER BY count(*) DESC, weekday_no, hour_no) = 1 AS is_peak
FROM (${named_bookings})
WHERE pickup_name IS NOT NULL AND booked_at IS NOT NULL
GROUP BY pickup_name, weekday_no, hour_no
