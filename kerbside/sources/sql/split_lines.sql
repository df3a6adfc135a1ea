-- Every line with its cells, null if it is malformed, and the headers that it names.
WITH typed AS (
    SELECT *, lower(regexp_extract(file_name, '\.[^./]*$')) AS extension FROM ride_file_lines
),
objects AS (
    SELECT *, CASE WHEN extension = '.json' AND json_valid(line_text)
                    AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS object
    FROM typed
)
SELECT
    *,
    CASE
        WHEN extension = '.csv' AND line_text <> ''
         AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
            lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
        ELSE json_extract_string(object, '$.*')
    END AS cells,
    if(extension = '.csv' AND line_no = 1, cells, json_keys(object)) AS headers,
    line_text <> '' AND NOT (extension = '.csv' AND line_no = 1) AS is_data
FROM objects
