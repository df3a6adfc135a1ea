WITH records AS (${file_records}),
checked AS (
    SELECT file_name, count(*) AS whole, count(reject_reason) AS rejected
    FROM (${checked_records})
    GROUP BY file_name
),
staged AS (
    SELECT file_name, count(*) AS loaded, sum(booking_value) AS amount
    FROM (${staged_records})
    GROUP BY file_name
)
SELECT
    file_name,
    data_lines AS total_rows,
    data_lines - coalesce(whole, 0) AS malformed_rows,
    coalesce(rejected, 0) AS rejected_rows,
    coalesce(whole - rejected, 0) - coalesce(loaded, 0) AS duplicate_rows,
    coalesce(loaded, 0) AS loaded_rows,
    coalesce(amount, 0)::DOUBLE AS loaded_value
FROM (${file_admission_check})
LEFT JOIN checked USING (file_name)
LEFT JOIN staged USING (file_name)
WHERE accepted
