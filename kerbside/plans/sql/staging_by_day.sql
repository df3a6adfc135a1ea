SELECT booking_date, count(*) AS row_count,
       count(*) FILTER (ingestion_ts >= '2024-12-01') AS second_round_rows,
       count(DISTINCT booking_id) AS distinct_bookings,
       coalesce(sum(booking_value), 0)::DOUBLE AS value_sum, max(ingestion_ts) AS last_load
FROM stg_rides
GROUP BY booking_date
