WITH entries(table_name, is_new) AS (
    SELECT lookup_table, is_new FROM (${lookup_names})
    UNION ALL SELECT 'customers', is_new FROM (${load_customers})
    UNION ALL SELECT 'bookings', true FROM (${new_bookings})
    UNION ALL SELECT 'cancellations', true FROM (${new_cancellations})
    UNION ALL SELECT 'incomplete_rides', true FROM (${new_incomplete_rides})
)
SELECT table_name, row_count AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
       row_count + rows_inserted AS rows_after
FROM (${warehouse_setup}) LEFT JOIN entries USING (table_name)
WHERE layer = 'core'
GROUP BY table_name, row_count
