-- Each day's most used payment type.
WITH counts AS (
    SELECT pickup_ts::DATE AS day, payment_type, count(*) AS n_trips
    FROM taxi_trips
    WHERE pickup_ts IS NOT NULL AND payment_type IS NOT NULL
    GROUP BY ALL
)
SELECT day, payment_type, n_trips
FROM counts
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n_trips DESC, payment_type) = 1
