-- Trips that fail each plausibility check.
WITH checks AS (
    SELECT epoch(dropoff_ts - pickup_ts) AS seconds,
        seconds < 0 AS ends_before_start,
        if(seconds > 0, distance * 3600 > 100 * seconds, NULL) AS too_fast,
        distance <= 0 AS no_distance,
        passengers <= 0 AS no_passengers,
        fare < 0 AS negative_fare,
        total <> fare + extra + tip + tolls AS wrong_total
    FROM taxi_trips
),
tallies (fault, n_checked, n_faulty) AS (
    SELECT 'ends_before_start', count(ends_before_start), count(*) FILTER (ends_before_start)
    FROM checks
    UNION ALL
    SELECT 'too_fast', count(too_fast), count(*) FILTER (too_fast)
    FROM checks
    UNION ALL
    SELECT 'no_distance', count(no_distance), count(*) FILTER (no_distance)
    FROM checks
    UNION ALL
    SELECT 'no_passengers', count(no_passengers), count(*) FILTER (no_passengers)
    FROM checks
    UNION ALL
    SELECT 'negative_fare', count(negative_fare), count(*) FILTER (negative_fare)
    FROM checks
    UNION ALL
    SELECT 'wrong_total', count(wrong_total), count(*) FILTER (wrong_total)
    FROM checks
)
SELECT *, n_faulty / nullif(n_checked, 0) AS share FROM tallies
