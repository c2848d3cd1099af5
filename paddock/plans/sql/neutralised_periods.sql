-- Runs of laps on which at least three drivers have a time and their median slowness is 1.2 or more.
WITH laps AS (
    SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL
), own AS (
    SELECT raceId, driverId, median(milliseconds) AS own_ms FROM laps GROUP BY raceId, driverId
), slow AS (
    SELECT l.raceId, l.lap
    FROM laps l JOIN own o ON l.raceId = o.raceId AND l.driverId = o.driverId
    WHERE o.own_ms <> 0
    GROUP BY l.raceId, l.lap
    HAVING count(*) >= 3 AND median(l.milliseconds / o.own_ms) >= 1.2
), runs AS (
    SELECT *, lap - row_number() OVER (PARTITION BY raceId ORDER BY lap) AS run FROM slow
)
SELECT raceId AS race_id, min(lap) AS first_lap, max(lap) AS last_lap, CAST(max(lap) - min(lap) + 1 AS INTEGER) AS laps
FROM runs GROUP BY raceId, run
