WITH records AS (SELECT *, []::VARCHAR[] AS lacking FROM raw_rides),
cells AS (
    SELECT *, regexp_matches(field, '^cancelled_|^incomplete_rides$') AS is_flag, CASE
        WHEN is_flag THEN as_flag::VARCHAR
        WHEN field IN ('booking_id', 'customer_id') THEN as_id
        WHEN field = 'booking_date' THEN as_date::VARCHAR
        WHEN field = 'booking_time' THEN as_time
        WHEN regexp_matches(field, '^avg_|value|distance|rating') THEN as_number::VARCHAR
        ELSE as_label END AS cleaned
    FROM (${cleaned_cells})
)
SELECT
    field AS column_name,
    count(row_id) AS total_rows,
    count(row_id) - count(text) AS missing_rows,
    count(text) FILTER (if(is_flag, as_number IS NULL, cleaned IS NULL)) AS unreadable_rows,
    count(DISTINCT text) AS raw_distinct,
    count(DISTINCT cleaned) AS clean_distinct,
    max(length(text))::INT AS max_length
FROM (${expected_headers}) LEFT JOIN cells USING (field)
GROUP BY field
