-- Trams and buses at the main interchange, per line and hour.
WITH calls AS (
    SELECT *, lower(trim(vehicle_mode, ' ')) AS mode
    FROM transit_calls
    WHERE station IS NOT NULL AND mode IN ('tram', 'bus')
)
SELECT line_name, hour(departure_ts)::INT AS hour, count(*) AS n_vehicles
FROM calls
WHERE station = 'OCCITANIE' AND line_name IS NOT NULL AND departure_ts IS NOT NULL
GROUP BY ALL
