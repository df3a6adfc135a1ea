WITH assessed AS (
    SELECT
        row_id,
        list_filter([
            if(r.booking_id.text IS NULL, 'booking_id:null', NULL),
            CASE WHEN r.booking_date.text IS NULL THEN 'booking_date:null'
                 WHEN r.booking_date.as_date IS NULL THEN 'booking_date:type' END,
            if(r.booking_value.text IS NOT NULL AND r.booking_value.as_number IS NULL,
               'booking_value:type', NULL),
            if(r.ride_distance.text IS NOT NULL AND r.ride_distance.as_number IS NULL,
               'ride_distance:type', NULL)
        ], lambda fault: fault IS NOT NULL) AS faults,
        r.booking_id.as_id AS booking_id,
        r.booking_date.as_date AS booking_date,
        if(r.booking_value.text IS NULL, 0, r.booking_value.as_number) AS booking_value,
        r.ride_distance.as_number AS ride_distance
    FROM (${checked_rides}) r
)
SELECT
    row_id,
    CASE WHEN len(faults) > 0 THEN 'rejected'
         WHEN row_id = min(row_id) OVER (PARTITION BY booking_id, len(faults) > 0) THEN 'loaded'
         ELSE 'duplicate' END AS outcome,
    * EXCLUDE (row_id)
FROM assessed
