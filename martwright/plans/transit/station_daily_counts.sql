-- Trams and buses per station and day.
WITH calls AS (
    SELECT *, lower(trim(vehicle_mode, ' ')) AS mode
    FROM transit_calls
    WHERE station IS NOT NULL AND mode IN ('tram', 'bus')
)
SELECT station, departure_ts::DATE AS day,
    count(*) FILTER (mode = 'tram') AS n_tram, count(*) FILTER (mode = 'bus') AS n_bus
FROM calls
WHERE departure_ts IS NOT NULL
GROUP BY station, day
