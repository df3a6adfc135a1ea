SELECT * FROM (${dashboard_rows})
WHERE booking_date >= '2024-03-01' AND booking_status IN ('Completed', 'Incomplete')
