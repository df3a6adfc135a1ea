SELECT status_name, count(*) AS booking_count,
       100 * count(*) / sum(count(*)) OVER () AS share_percent,
       (SELECT count(*) FROM bookings) AS total_bookings,
       (row_number() OVER (ORDER BY count(*) DESC, status_name))::INT AS sort_order
FROM bookings JOIN booking_statuses USING (status_id)
GROUP BY status_name
