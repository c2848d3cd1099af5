-- Laps equal to their race's fastest recorded time.
WITH laps AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds
FROM laps
WHERE milliseconds = (SELECT min(milliseconds) FROM laps l2 WHERE l2.raceId = laps.raceId)
