SELECT
    count(*) AS total_bookings,
    coalesce(sum(booking_value), 0)::DOUBLE AS total_revenue,
    (SELECT count(*) FROM cancellations) AS total_cancellations,
    coalesce(avg(booking_value) FILTER (completed), 0) AS avg_completed_value,
    (SELECT count(*) FROM cancellations) * avg_completed_value AS estimated_lost_revenue,
    (SELECT count(*) FROM incomplete_rides) AS total_incomplete,
    coalesce(sum(booking_value) FILTER (is_incomplete), 0)::DOUBLE AS incomplete_cost,
    incomplete_cost / (SELECT nullif(count(*), 0) FROM incomplete_rides) AS avg_incomplete_value,
    (SELECT correlation FROM (${metric_correlations})
     WHERE metric_a = 'booking_value' AND metric_b = 'ride_distance') AS value_distance_correlation,
    0 AS failed_analyses
FROM (${named_bookings})
