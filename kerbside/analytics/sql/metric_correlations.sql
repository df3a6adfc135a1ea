SELECT metric_a, metric_b, count(a + b) AS pair_count,
       if(count(DISTINCT a + 0 * b) > 1 AND count(DISTINCT b + 0 * a) > 1, corr(a, b), NULL)
           AS correlation
FROM (${metric_pairs})
GROUP BY metric_a, metric_b
