WITH endings AS (
    SELECT DISTINCT asctime, message, regexp_full_match(message,
        'Run complete \| rows: \d{1,12} \| loaded: \d{1,12} \| rejected: \d{1,12}'
        || ' \| duplicates: \d{1,12} \| seconds: \d{1,12}(\.\d+)?') AS is_summary,
        if(is_summary, regexp_extract_all(message, '[\d.]+')::DOUBLE[], [0, 0, 0, 0, 0]) AS figures
    FROM log_records
    WHERE starts_with(message, 'Run complete') OR message = 'Run aborted'
)
SELECT asctime::DATE AS run_date, count(*) FILTER (is_summary) AS completed_runs,
       count(*) FILTER (NOT is_summary AND message <> 'Run aborted') AS broken_summaries,
       count(*) FILTER (message = 'Run aborted') AS failed_runs,
       sum(figures[1])::BIGINT AS total_rows, sum(figures[2])::BIGINT AS loaded_rows,
       sum(figures[3])::BIGINT AS rejected_rows, sum(figures[4])::BIGINT AS duplicate_rows,
       sum(figures[5]) AS total_seconds, total_rows / nullif(total_seconds, 0) AS rows_per_second
FROM endings
GROUP BY run_date
