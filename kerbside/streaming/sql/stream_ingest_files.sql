WITH records AS (${file_records}),
staged AS (${staged_records}),
brought AS (
    SELECT file_name, count(*) AS bookings, sum(booking_value) AS amount
    FROM (FROM staged QUALIFY file_name = min(file_name) OVER (PARTITION BY booking_id))
    GROUP BY file_name
),
introduced AS (
    SELECT file_name, count(*) AS customers
    FROM (SELECT min(file_name) AS file_name FROM staged GROUP BY customer_id)
    GROUP BY file_name
)
SELECT
    file_name,
    if(accepted, 'finished', 'refused') AS outcome,
    coalesce(malformed_rows, 0) AS malformed_rows,
    coalesce(rejected_rows, 0) AS rejected_rows,
    coalesce(duplicate_rows, 0) AS duplicate_rows,
    coalesce(loaded_rows, 0) AS loaded_rows,
    coalesce(bookings, 0) AS new_bookings,
    coalesce(amount, 0)::DOUBLE AS new_value,
    coalesce(customers, 0) AS new_customers
FROM (${file_admission_check})
LEFT JOIN (${file_runs}) USING (file_name)
LEFT JOIN brought USING (file_name)
LEFT JOIN introduced USING (file_name)
