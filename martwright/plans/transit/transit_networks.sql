-- The first name and the number of all stations that each station can reach.
WITH RECURSIVE served AS (
    SELECT DISTINCT station, line_name
    FROM transit_calls
    WHERE station IS NOT NULL AND line_name IS NOT NULL
),
rides AS (
    SELECT DISTINCT a.station AS origin, b.station AS destination
    FROM served AS a JOIN served AS b USING (line_name)
),
reachable (station, other) AS (
    SELECT station, station FROM served
    UNION
    SELECT station, destination FROM reachable JOIN rides ON origin = other
)
SELECT station, min(other) AS network, count(*) AS n_stations FROM reachable GROUP BY station
