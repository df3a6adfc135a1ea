SELECT row_id, cleaned.booking_id, raw.file_name, raw.booking_status, raw.booking_value,
       count(*) OVER booking - 1 AS dropped_rows
FROM (${clean_rides}) cleaned JOIN raw_rides raw USING (row_id)
WINDOW booking AS (PARTITION BY cleaned.booking_id)
QUALIFY row_id = min(row_id) OVER booking
