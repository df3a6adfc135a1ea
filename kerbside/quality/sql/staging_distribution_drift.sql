WITH rides AS (
    SELECT NULL::DATE AS load_date, status_name AS booking_status, vehicle_type_name AS vehicle_type,
           pickup_name AS pickup_location, method_name AS payment_method,
           booking_value, ride_distance, avg_vtat, avg_ctat
    FROM (${named_bookings})
    UNION ALL
    SELECT ingestion_ts::DATE, booking_status, vehicle_type, pickup_location, payment_method,
           booking_value, ride_distance, avg_vtat, avg_ctat
    FROM stg_rides
), amounts AS (
    SELECT load_date, column_name, amount FROM rides UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (booking_value, ride_distance, avg_vtat, avg_ctat))
), sorted AS (
    SELECT column_name, list(amount ORDER BY amount) AS ascending
    FROM amounts WHERE load_date IS NULL AND amount IS NOT NULL GROUP BY column_name
), deciles AS (
    SELECT column_name, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM sorted
), classes AS (
    SELECT load_date, column_name, class FROM rides UNPIVOT INCLUDE NULLS (
        class FOR column_name IN (booking_status, vehicle_type, pickup_location, payment_method))
    UNION ALL
    SELECT load_date, column_name, CASE WHEN amount IS NOT NULL
        THEN coalesce(len([edge FOR edge IN edges IF edge < amount]), 0)::VARCHAR END
    FROM amounts LEFT JOIN deciles USING (column_name)
), shares AS (
    SELECT load_date, column_name, class, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY load_date, column_name) AS share
    FROM classes GROUP BY load_date, column_name, class
), sides AS (
    SELECT load_date, column_name, class, n, share FROM shares WHERE load_date IS NOT NULL
    UNION ALL
    SELECT day, column_name, class, 0, -share
    FROM shares, (SELECT DISTINCT ingestion_ts::DATE AS day FROM stg_rides) WHERE load_date IS NULL
), gaps AS (
    SELECT load_date, column_name, max(n) AS staged, min(n) AS unseen, abs(sum(share)) AS gap
    FROM sides GROUP BY load_date, column_name, class
)
SELECT load_date, column_name, sum(staged)::BIGINT AS staged_rows, sum(unseen)::BIGINT AS unseen_rows,
       CASE WHEN EXISTS (FROM bookings) THEN sum(gap) / 2 END AS drift
FROM gaps
GROUP BY load_date, column_name
