-- The ten busiest pickup zones and drop-off zones.
WITH counts AS (
    SELECT 'pickup' AS side, pickup_zone AS zone, count(*) AS n_trips FROM taxi_trips GROUP BY ALL
    UNION ALL
    SELECT 'dropoff', dropoff_zone, count(*) FROM taxi_trips GROUP BY ALL
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY n_trips DESC, zone))::INT AS rank,
    zone, n_trips
FROM counts
WHERE zone IS NOT NULL
QUALIFY rank <= 10
