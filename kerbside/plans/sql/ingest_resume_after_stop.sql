SELECT
    file_name,
    count(*) AS total_rows,
    count(DISTINCT booking_id.as_id) FILTER (reject_reason IS NULL) AS staged_rows,
    count(reject_reason) AS rejected_rows,
    total_rows - staged_rows - rejected_rows AS duplicate_rows,
    staged_rows AS staged_bookings
FROM (${checked_rides})
GROUP BY file_name
