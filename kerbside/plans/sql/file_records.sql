-- The whole records of all admissible files, with the headers that their file lacks.
SELECT row_number() OVER (ORDER BY line_no, line_id) AS row_id, NULL AS received_at,
       coalesce(lacking, []) AS lacking, combined.* EXCLUDE (line_id)
FROM (${combine_ride_files}) combined
LEFT JOIN (
    SELECT file_name, list(header) AS lacking
    FROM (${file_schema_drift}) WHERE drift = 'absent' GROUP BY file_name
) USING (file_name)
JOIN ride_file_lines USING (line_id)
