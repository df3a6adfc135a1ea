SELECT booking_date, vehicle_type_name AS vehicle_type, count(*) AS booking_count,
       count(*) FILTER (status_name = 'Completed') AS completed_count,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue
FROM (
    SELECT * FROM (${staged_versions})
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY booking_id)
)
GROUP BY ALL
