WITH fates AS (
    SELECT
        s.*,
        CASE WHEN s.booking_id IS NULL THEN 'no_id' WHEN b.booking_id IS NOT NULL THEN 'in_core'
             WHEN row_number() OVER history = 1 THEN 'new' ELSE 'repeat' END AS fate,
        if(b.booking_id IS NULL, first_value(s.booking_value) OVER history, b.booking_value) AS kept
    FROM stg_rides s LEFT JOIN bookings b ON b.booking_id = s.booking_id
    WINDOW history AS (PARTITION BY s.booking_id ORDER BY ingestion_ts)
)
SELECT
    ingestion_ts::DATE AS load_date,
    count(*) AS staged_rows,
    count(*) FILTER (fate = 'no_id') AS no_id_rows,
    count(*) FILTER (fate = 'in_core') AS in_core_rows,
    count(*) FILTER (fate = 'new') AS new_rows,
    count(*) FILTER (fate = 'repeat') AS repeat_rows,
    count(*) FILTER (fate IN ('in_core', 'repeat') AND booking_value IS DISTINCT FROM kept)
        AS lost_corrections,
    count(*) FILTER (
        cancelled_rides_by_customer = 1 AND reason_for_cancelling_by_customer IS NULL
        OR cancelled_rides_by_driver = 1 AND driver_cancellation_reason IS NULL
        OR incomplete_rides = 1 AND incomplete_rides_reason IS NULL) AS events_without_reason
FROM fates
GROUP BY load_date
