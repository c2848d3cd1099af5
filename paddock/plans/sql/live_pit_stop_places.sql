-- Places lost around every stop, over both feeds at rest.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position FROM lap_times
), stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.lap, b.position AS place_before, a.position AS place_after,
       a.position - b.position AS places_lost
FROM stops s
LEFT JOIN laps b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
LEFT JOIN laps a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1
