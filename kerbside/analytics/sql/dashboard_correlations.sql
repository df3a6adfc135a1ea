SELECT metric_a, metric_b, count(*) AS row_count,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM (${metric_pairs})
WHERE booking_date BETWEEN '2024-01-01' AND '2024-06-30' AND list_count(numbers) = 5
GROUP BY metric_a, metric_b
