-- Trips, share, distance and median fare per pair of zones.
SELECT pickup_zone, dropoff_zone, count(*) AS n_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS origin_share,
    avg(distance)::DOUBLE AS avg_distance, median(fare::DOUBLE) AS median_fare
FROM taxi_trips
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
