SELECT customer_id, stored IS NULL AS is_new, first_staged_at
FROM (SELECT DISTINCT customer_id, true AS stored FROM bookings)
FULL JOIN (SELECT customer_id, min(ingestion_ts) AS first_staged_at FROM stg_rides GROUP BY ALL)
    USING (customer_id)
WHERE customer_id IS NOT NULL
