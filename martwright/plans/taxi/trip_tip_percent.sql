-- Tips as a percentage of fares.
SELECT count(*) AS n_trips, sum(tip)::DOUBLE AS total_tip, sum(fare)::DOUBLE AS total_fare,
    100 * total_tip / nullif(total_fare, 0) AS tip_percent
FROM taxi_trips
WHERE tip IS NOT NULL AND fare IS NOT NULL
