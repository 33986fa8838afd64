-- Trips and disputes per zone and sliding hour, over the whole stream.
SELECT pickup_zone,
    time_bucket(INTERVAL 30 MINUTE, pickup_ts) - to_minutes(earlier) AS window_start,
    count(*) AS n_trips, count(*) FILTER (payment_type = 4) AS n_disputes
FROM (SELECT *, unnest([0, 30]) AS earlier FROM taxi_trips)
WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
GROUP BY ALL
