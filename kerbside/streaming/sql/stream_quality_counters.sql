WITH marked AS (
    SELECT *, reject_reason IS NULL AND row_id = min(row_id) OVER (
        PARTITION BY booking_id.as_id, reject_reason IS NULL) AS is_loaded
    FROM (${checked_rides})
)
SELECT received_at::DATE AS received_date, count(*) AS total_rows,
       count(reject_reason) AS rejected_rows,
       count(*) FILTER (reject_reason IS NULL AND NOT is_loaded) AS duplicate_rows,
       count(*) FILTER (is_loaded) AS loaded_rows,
       (sum(loaded_rows) OVER (ORDER BY received_date))::BIGINT AS loaded_so_far
FROM marked
GROUP BY received_date
