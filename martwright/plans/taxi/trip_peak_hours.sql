-- The hours of the day by their pickups.
WITH counts AS (
    SELECT hour(pickup_ts)::INT AS hour, count(*) AS n_trips
    FROM taxi_trips
    WHERE pickup_ts IS NOT NULL
    GROUP BY ALL
)
SELECT hour, n_trips, (row_number() OVER (ORDER BY n_trips DESC, hour))::INT AS rank FROM counts
