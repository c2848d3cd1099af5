-- All-time fastest lap per circuit.
WITH laps AS (
    SELECT DISTINCT l.* FROM lap_times l WHERE l.milliseconds IS NOT NULL
), rows AS (
    SELECT r.circuitId AS circuit_id, l.milliseconds, l.raceId AS race_id, r.year AS race_year,
           l.driverId AS driver_id, l.lap
    FROM laps l JOIN races r ON l.raceId = r.raceId
)
SELECT * FROM rows
WHERE milliseconds = (SELECT min(milliseconds) FROM rows r2 WHERE r2.circuit_id = rows.circuit_id)
