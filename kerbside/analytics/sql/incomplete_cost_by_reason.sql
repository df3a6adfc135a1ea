SELECT reason_description, count(*) AS ride_count,
       coalesce(sum(booking_value), 0)::DOUBLE AS total_cost, total_cost / ride_count AS avg_value,
       100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM incomplete_rides i
LEFT JOIN bookings USING (booking_id)
LEFT JOIN ride_reasons r ON r.reason_id = i.reason_id AND reason_kind = 'incomplete'
GROUP BY reason_description
