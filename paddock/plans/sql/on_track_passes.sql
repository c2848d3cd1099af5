-- Changes of order between two consecutive laps, without those of drivers who stopped on one of them.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL
), moved AS (
    SELECT n.raceId, n.driverId, n.lap, n.position, p.position AS before
    FROM laps n JOIN laps p ON n.raceId = p.raceId AND n.driverId = p.driverId AND p.lap = n.lap - 1
    WHERE NOT EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId
                      AND s.lap IN (n.lap - 1, n.lap))
)
SELECT a.driverId AS driver_id, b.driverId AS passed_driver_id, count(*) AS passes, count(DISTINCT a.raceId) AS races
FROM moved a JOIN moved b ON a.raceId = b.raceId AND a.lap = b.lap AND b.before < a.before AND a.position < b.position
GROUP BY a.driverId, b.driverId
