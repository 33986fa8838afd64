-- The ten stations most served by trams and buses.
WITH calls AS (
    SELECT *, lower(trim(vehicle_mode, ' ')) AS mode
    FROM transit_calls
    WHERE station IS NOT NULL AND mode IN ('tram', 'bus')
),
counts AS (
    SELECT station, count(*) AS n_calls FROM calls GROUP BY station
)
SELECT (row_number() OVER (ORDER BY n_calls DESC, station))::INT AS rank, station, n_calls
FROM counts
QUALIFY rank <= 10
