SELECT label || 'km' AS distance_bucket, bucket_no, count(*) AS ride_count,
       100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM bookings JOIN (${distance_edges}) ON ride_distance >= low AND ride_distance < high
GROUP BY label, bucket_no
