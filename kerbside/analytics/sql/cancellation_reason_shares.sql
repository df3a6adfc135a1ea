SELECT cancelled_by, reason_description, count(*) AS cancellation_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY cancelled_by) AS share_percent,
       (row_number() OVER (PARTITION BY cancelled_by
                           ORDER BY count(*) DESC, reason_description))::INT AS sort_order
FROM cancellations JOIN ride_reasons USING (reason_id)
WHERE reason_kind = 'cancellation' AND cancelled_by IN ('CUSTOMER', 'DRIVER')
GROUP BY cancelled_by, reason_description
