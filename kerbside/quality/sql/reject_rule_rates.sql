WITH verdicts AS (
    SELECT row_id, received_at, reject_reason,
           unnest(['required', 'completed', 'rating', 'negative', 'both_cancelled',
                   'customer_reason', 'driver_reason', 'cancelled_incomplete']) AS rule_name,
           unnest(['is NULL', 'completed rides', 'allowed range', 'negative', 'Both customer',
                   'Customer cancellation', 'Driver cancellation', 'and incomplete']) AS wording
    FROM (${checked_rides})
),
counted AS (
    SELECT *, contains(reject_reason, wording) AS failed,
           count(*) FILTER (failed) OVER (PARTITION BY row_id) AS faults
    FROM verdicts
)
SELECT date_trunc('month', received_at)::DATE AS month_start, rule_name, count(*) AS total_rows,
       count(*) FILTER (failed) AS failed_rows,
       count(*) FILTER (failed AND faults = 1) AS only_fault_rows,
       100 * failed_rows / total_rows AS failed_percent
FROM counted
GROUP BY month_start, rule_name
