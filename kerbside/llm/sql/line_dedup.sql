WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), filled AS (
    SELECT doc_id, place, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content != ''
), ahead AS (
    SELECT doc_id, place, list(content) OVER next AS contents, list(place) OVER next AS places
    FROM filled
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, places[:size] AS places
    FROM ahead, (VALUES (1), (2), (3)) AS sizes(size)
    WHERE size <= len(contents)
    QUALIFY row_number() OVER (PARTITION BY contents[:size] ORDER BY doc_id, place) > 1
        AND (size = 3 OR len(array_to_string(contents[:size], '')) >= 20
             OR count(*) OVER (PARTITION BY contents[:size]) >= 5)
), deleted AS (
    SELECT DISTINCT doc_id, unnest(places) AS place FROM repeats
), marked AS (
    SELECT lines.*, CASE WHEN filled.place IS NOT NULL THEN deleted.place IS NOT NULL END AS gone
    FROM lines LEFT JOIN filled USING (doc_id, place) LEFT JOIN deleted USING (doc_id, place)
), judged AS (
    SELECT *, coalesce(
        last_value(gone IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place)
        AND last_value(gone IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place DESC), false
    ) AS dropped
    FROM marked
)
SELECT doc_id, count(*) FILTER (gone) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
       END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
