WITH records AS (SELECT *, []::VARCHAR[] AS lacking FROM raw_rides)
SELECT * FROM (${checked_records})
