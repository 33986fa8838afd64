-- The mean trip length.
SELECT count(distance) AS n_trips, avg(distance)::DOUBLE AS avg_distance FROM taxi_trips
