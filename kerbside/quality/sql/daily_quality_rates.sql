WITH marked AS (
    SELECT *, reject_reason IS NULL AND row_id > min(row_id) OVER (
        PARTITION BY file_name, booking_id.as_id, reject_reason IS NULL) AS is_copy
    FROM (${checked_rides})
),
days AS (
    SELECT received_at::DATE AS received_date, count(*) AS total_rows,
           count(reject_reason) AS rejected_rows, count(*) FILTER (is_copy) AS duplicate_rows
    FROM marked
    GROUP BY received_date
)
SELECT *, rejected_rows / total_rows AS reject_rate, duplicate_rows / total_rows AS duplicate_rate,
       sum(rejected_rows) OVER earlier / sum(total_rows) OVER earlier AS baseline_rate,
       coalesce(rejected_rows * sum(total_rows) OVER earlier
                > 2 * total_rows * sum(rejected_rows) OVER earlier, false) AS alert
FROM days
WINDOW earlier AS (
    ORDER BY received_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
