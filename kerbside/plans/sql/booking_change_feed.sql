WITH seen AS (
    SELECT DISTINCT booking_id, ingestion_ts,
           struct_pack(booking_status, booking_value, ride_distance, payment_method) AS held
    FROM stg_rides
    WHERE booking_id IS NOT NULL
),
changes AS (
    SELECT *, lag(held) OVER (PARTITION BY booking_id ORDER BY ingestion_ts) AS was
    FROM seen
    QUALIFY held IS DISTINCT FROM was
)
SELECT
    booking_id,
    (row_number() OVER history)::INT AS version_no,
    if(version_no = 1, 'insert', 'update') AS change_kind,
    if(version_no = 1, [], list_filter([
        if(held.booking_status IS DISTINCT FROM was.booking_status, 'booking_status', NULL),
        if(held.booking_value IS DISTINCT FROM was.booking_value, 'booking_value', NULL),
        if(held.ride_distance IS DISTINCT FROM was.ride_distance, 'ride_distance', NULL),
        if(held.payment_method IS DISTINCT FROM was.payment_method, 'payment_method', NULL)
    ], lambda name: name IS NOT NULL)) AS changed_columns,
    ingestion_ts AS valid_from,
    lead(ingestion_ts) OVER history AS valid_to,
    held.*
FROM changes
WINDOW history AS (PARTITION BY booking_id ORDER BY ingestion_ts)
