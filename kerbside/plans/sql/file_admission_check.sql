WITH files AS (
    SELECT file_name, extension, count(*) FILTER (is_data) AS data_lines,
           list_transform(flatten(list(DISTINCT headers)), lambda h: lower(h)) AS found
    FROM (${split_lines})
    GROUP BY file_name, extension
),
assessed AS (
    SELECT *, CASE WHEN extension NOT IN ('.csv', '.json')
        THEN 'File extension ' || extension || ' not supported'
        ELSE 'Missing required columns: [' || (
            SELECT string_agg(chr(39) || header || chr(39), ', ' ORDER BY required_no)
            FROM (${expected_headers})
            WHERE required_no IS NOT NULL AND NOT list_contains(found, lower(header))) || ']'
    END AS error
    FROM files
)
SELECT file_name, extension, error IS NULL AS accepted, error, data_lines FROM assessed
