-- Disputed trips per day.
SELECT pickup_ts::DATE AS day, count(*) FILTER (payment_type = 4) AS n_disputes
FROM taxi_trips
WHERE pickup_ts IS NOT NULL
GROUP BY day
