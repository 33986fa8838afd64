-- The fewest rides from the main interchange. No shortest way takes a line twice.
WITH RECURSIVE served AS (
    SELECT DISTINCT station, line_name
    FROM transit_calls
    WHERE station IS NOT NULL AND line_name IS NOT NULL
),
rides AS (
    SELECT DISTINCT a.station AS origin, b.station AS destination
    FROM served AS a JOIN served AS b USING (line_name)
),
reached (station, n) AS (
    SELECT station, 0 FROM served WHERE station = 'OCCITANIE'
    UNION
    SELECT destination, n + 1
    FROM reached JOIN rides ON origin = station
    WHERE n < (SELECT count(DISTINCT line_name) FROM served)
)
SELECT station, min(n)::INT AS n_rides
FROM served LEFT JOIN reached USING (station)
GROUP BY station
