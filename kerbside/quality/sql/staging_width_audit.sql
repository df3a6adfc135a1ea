WITH limits(column_name, size_limit) AS (VALUES
    ('booking_id', 20), ('customer_id', 20), ('payment_method', 20), ('vehicle_type', 30),
    ('pickup_location', 50), ('drop_location', 50), ('booking_status', 100),
    ('reason_for_cancelling_by_customer', 100), ('driver_cancellation_reason', 100),
    ('incomplete_rides_reason', 100), ('avg_vtat', 9999.99), ('avg_ctat', 9999.99),
    ('ride_distance', 9999.99), ('booking_value', 99999999.99)
),
sizes AS (
    UNPIVOT (
        SELECT booking_id AS booking,
               length(COLUMNS('_id$|method|type|location|status|reason'))::DECIMAL(12, 2),
               abs(COLUMNS('^avg_|distance|value'))::DECIMAL(12, 2)
        FROM stg_rides
    ) ON COLUMNS(* EXCLUDE (booking)) INTO NAME column_name VALUE size
)
SELECT column_name, size_limit::DOUBLE AS size_limit,
       count(*) FILTER (size > limits.size_limit) AS rows_over,
       count(DISTINCT booking) FILTER (size > limits.size_limit) AS bookings_over,
       max(size)::DOUBLE AS largest
FROM limits LEFT JOIN sizes USING (column_name)
GROUP BY column_name, limits.size_limit
