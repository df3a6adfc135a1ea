WITH RECURSIVE flows AS (
    SELECT pickup_location_id AS source, drop_location_id AS target, count(*) AS rides
    FROM (${named_bookings})
    WHERE completed AND pickup_name IS NOT NULL AND drop_name IS NOT NULL AND source <> target
    GROUP BY ALL
),
links AS (
    SELECT source, first(target ORDER BY rides DESC, target) AS target FROM flows GROUP BY source
),
reach(location_id, other) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT location_id, target
    FROM reach
    JOIN (SELECT * FROM links UNION SELECT target, source FROM links) ON source = other
),
areas AS (
    SELECT location_id, min(other) AS area_id, count(*) AS area_size FROM reach GROUP BY location_id
),
inside AS (
    SELECT a.area_id, sum(rides) AS rides
    FROM flows JOIN areas a ON a.location_id = source JOIN areas b ON b.location_id = target
    WHERE a.area_id = b.area_id
    GROUP BY a.area_id
)
SELECT location_id, location_name, target AS top_destination_id, area_id, area_size,
       coalesce(rides, 0)::BIGINT AS area_rides
FROM locations
JOIN areas USING (location_id)
LEFT JOIN inside USING (area_id)
LEFT JOIN links ON source = location_id
