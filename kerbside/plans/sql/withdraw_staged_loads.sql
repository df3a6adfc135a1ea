WITH before AS (${transferred_rows}),
remaining AS (
    SELECT * FROM stg_rides WHERE ingestion_ts::DATE NOT BETWEEN '2024-10-14' AND '2024-10-27'
),
after AS (WITH stg_rides AS (FROM remaining) FROM (${transferred_rows}))
SELECT table_name, row_key, if(after.content IS NULL, 'deleted', 'replaced') AS action,
       before.booking_value AS value_before, after.booking_value AS value_after
FROM before LEFT JOIN after USING (table_name, row_key)
WHERE before.content IS DISTINCT FROM after.content
