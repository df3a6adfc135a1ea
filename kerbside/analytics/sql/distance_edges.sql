SELECT * FROM (VALUES
    (1, '0-5', 0, 5), (2, '5-10', 5, 10), (3, '10-20', 10, 20), (4, '20-50', 20, 50),
    (5, '50-100', 50, 100), (6, '100+', 100, 500)
) AS edges(bucket_no, label, low, high)
