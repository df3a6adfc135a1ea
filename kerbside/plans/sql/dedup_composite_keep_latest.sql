SELECT row_id, customer_id, booking_date, booking_time, pickup_location, booking_id,
       count(*) OVER ride AS copies, count(DISTINCT booking_id) OVER ride AS distinct_booking_ids
FROM (${clean_rides})
WINDOW ride AS (PARTITION BY customer_id, booking_date, booking_time, pickup_location)
QUALIFY row_id = max(row_id) OVER ride
