-- Tram and bus traffic levels per station and hour.
WITH calls AS (
    SELECT *, lower(trim(vehicle_mode, ' ')) AS mode
    FROM transit_calls
    WHERE station IS NOT NULL AND mode IN ('tram', 'bus')
)
SELECT station, hour(departure_ts)::INT AS hour,
    count(*) FILTER (mode = 'tram') AS n_tram, count(*) FILTER (mode = 'bus') AS n_bus,
    CASE WHEN n_tram < 4 THEN 'faible' WHEN n_tram < 10 THEN 'moyen' ELSE 'fort' END AS tram_level,
    CASE WHEN n_bus < 4 THEN 'faible' WHEN n_bus < 10 THEN 'moyen' ELSE 'fort' END AS bus_level
FROM calls
WHERE departure_ts IS NOT NULL
GROUP BY station, hour
