-- Waits between a line's vehicles at each station.
WITH departures AS (
    SELECT DISTINCT line_name, direction, station, departure_ts
    FROM transit_calls
    WHERE line_name IS NOT NULL AND direction IS NOT NULL AND station IS NOT NULL
),
gaps AS (
    SELECT *, epoch(departure_ts - lag(departure_ts) OVER same_day) AS gap
    FROM departures
    WINDOW same_day AS (
        PARTITION BY line_name, direction, station, departure_ts::DATE ORDER BY departure_ts
    )
)
SELECT line_name, direction, station, count(*) AS n_gaps, avg(gap) AS avg_gap_sec,
    max(gap) AS max_gap_sec
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
