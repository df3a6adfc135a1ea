-- Over a relation "records" with a row_id: one row per record and field, read in every way.
WITH cells AS (
    SELECT row_id, field, CASE WHEN given NOT IN (
        '', 'null', 'NULL', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>',
        '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN given END AS text
    FROM records
    UNPIVOT INCLUDE NULLS (
        given FOR field IN (COLUMNS(* EXCLUDE (row_id, file_name, received_at, lacking))))
),
trimmed AS (
    SELECT *, regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS core FROM cells
)
SELECT
    row_id,
    field,
    text,
    regexp_replace(replace(text, '"', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS as_id,
    CASE WHEN core = '' THEN '' WHEN core <> 'nan' THEN array_to_string(list_transform(
        regexp_extract_all(core, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), '')
    END AS as_label,
    CASE WHEN regexp_full_match(core, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND abs(try_cast(core AS DOUBLE)) < 1e9 THEN core::DOUBLE + 0 END AS as_number,
    if(core ILIKE '%e%', as_number::VARCHAR, core) AS digits,
    CASE WHEN as_number IS NOT NULL
         THEN round(try_cast(digits AS DECIMAL(38, 24)), 2)::DECIMAL(12, 2) END AS as_amount,
    coalesce(trunc(as_number)::INT, 0) AS as_flag,
    CASE WHEN regexp_full_match(core, '\d{4}-\d\d?-\d\d?') AND core NOT LIKE '0000%'
         THEN try_cast(core AS DATE) END AS as_date,
    CASE WHEN regexp_full_match(core, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
         THEN strftime(strptime(core, '%H:%M:%S'), '%H:%M:%S') END AS as_time
FROM trimmed
