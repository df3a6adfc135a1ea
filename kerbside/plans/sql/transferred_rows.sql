-- Each row that a transfer adds to the four growing core tables, with all its values as one text.
SELECT 'bookings' AS table_name, booking_id AS row_key, to_json(added)::VARCHAR AS content,
       booking_value
FROM (${new_bookings}) added
UNION ALL SELECT 'cancellations', booking_id, to_json(added)::VARCHAR, NULL FROM (${new_cancellations}) added
UNION ALL SELECT 'incomplete_rides', booking_id, reason_description, NULL FROM (${new_incomplete_rides})
UNION ALL SELECT 'customers', customer_id, '', NULL FROM (${load_customers}) WHERE is_new
