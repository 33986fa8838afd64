-- The three days with the most pickups.
WITH counts AS (
    SELECT pickup_ts::DATE AS day, count(*) AS n_trips
    FROM taxi_trips
    WHERE pickup_ts IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n_trips DESC, day))::INT AS rank, day, n_trips
FROM counts
QUALIFY rank <= 3
