-- The mean and the median fare.
SELECT count(fare) AS n_trips, avg(fare)::DOUBLE AS avg_fare, median(fare::DOUBLE) AS median_fare
FROM taxi_trips
