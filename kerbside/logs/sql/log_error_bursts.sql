WITH errors AS (SELECT DISTINCT asctime, module, message FROM log_records WHERE levelno >= 40),
gaps AS (
    SELECT *, asctime > lag(asctime) OVER (PARTITION BY module ORDER BY asctime)
                        + INTERVAL 300 SECONDS AS opens
    FROM errors
),
bursts AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY module ORDER BY asctime) AS burst FROM gaps
)
SELECT module, min(asctime) AS started_at, max(asctime) AS ended_at, count(*) AS error_count,
       count(DISTINCT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g'))
           AS distinct_problems
FROM bursts
GROUP BY module, burst
HAVING error_count >= 3
