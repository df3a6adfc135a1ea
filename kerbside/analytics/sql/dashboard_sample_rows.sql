SELECT * FROM (${dashboard_rows})
WHERE booking_date BETWEEN '2024-01-01' AND '2024-06-30'
ORDER BY booking_id
LIMIT 500
