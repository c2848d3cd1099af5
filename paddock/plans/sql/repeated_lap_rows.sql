-- Lap keys delivered more than once: copies and distinct versions.
SELECT raceId AS race_id, driverId AS driver_id, lap, count(*) AS copies,
       count(DISTINCT (raceId, driverId, lap, position, time, milliseconds)) AS versions
FROM lap_times GROUP BY raceId, driverId, lap HAVING count(*) >= 2
