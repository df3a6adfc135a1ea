WITH lines AS (SELECT * FROM (${split_lines}) WHERE extension IN ('.csv', '.json')),
expected AS (${expected_headers}),
given AS (SELECT DISTINCT file_name, unnest(headers) AS header FROM lines),
wanted AS (
    SELECT file_name, unnest((SELECT list(expected) FROM expected), recursive := true)
    FROM (SELECT DISTINCT file_name FROM lines)
)
SELECT file_name, header, 'absent' AS drift, required_no IS NOT NULL AS blocking
FROM wanted
WHERE (file_name, lower(header)) NOT IN (SELECT (file_name, lower(header)) FROM given)
UNION ALL
SELECT file_name, header,
       if(lower(header) IN (SELECT lower(header) FROM expected), 'respelled', 'unknown'), false
FROM given
WHERE header NOT IN (SELECT header FROM expected)
