-- Per race and driver: distinct timed laps, best and mean lap time.
WITH laps AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms
FROM laps GROUP BY raceId, driverId
