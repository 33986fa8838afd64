-- The share of trips with exactly two passengers.
SELECT count(passengers) AS n_trips, count(*) FILTER (passengers = 2) AS n_two,
    n_two / nullif(n_trips, 0) AS share, coalesce(share > 0.5, false) AS is_majority
FROM taxi_trips
