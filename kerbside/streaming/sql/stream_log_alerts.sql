WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, asctime) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT asctime, levelno, module, message FROM log_records WHERE levelno >= 20)
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS record_count,
       count(*) FILTER (levelno >= 40) AS error_count,
       count(*) FILTER (levelno >= 50) AS critical_count,
       min(asctime) FILTER (levelno >= 40) AS first_error_at
FROM placed
GROUP BY window_start
HAVING critical_count > 0 OR error_count >= 3
