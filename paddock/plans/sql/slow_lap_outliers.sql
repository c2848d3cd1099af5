-- Laps slower than 1.3 times the driver's median lap in that race.
WITH laps AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL), med AS (
    SELECT raceId, driverId, median(milliseconds) AS median_ms FROM laps GROUP BY raceId, driverId
)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, CAST(m.median_ms AS DOUBLE) AS median_ms
FROM laps l JOIN med m ON l.raceId = m.raceId AND l.driverId = m.driverId
WHERE l.milliseconds > 1.3 * m.median_ms
