SELECT date_trunc('hour', booking_date + booking_time::TIME) AS hour_start, vehicle_type,
       count(DISTINCT booking_id) AS booking_count, count(*) AS record_count
FROM (${clean_rides}) JOIN (SELECT row_id, received_at FROM raw_rides) USING (row_id)
WHERE booking_id IS NOT NULL
  AND received_at <= booking_date + booking_time::TIME + INTERVAL 72 HOURS
GROUP BY ALL
