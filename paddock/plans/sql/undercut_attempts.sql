-- Pairs of stops at most five laps apart by cars at most three places apart, with no other stop of either around them.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL
), stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
)
SELECT a.raceId AS race_id, a.driverId AS driver_id, a.lap, b.driverId AS rival_id, b.lap AS rival_lap,
       pa.position - pb.position AS places_behind, qa.position < qb.position AS ahead_after
FROM stops a
JOIN stops b ON b.raceId = a.raceId AND b.driverId <> a.driverId AND b.lap BETWEEN a.lap + 1 AND a.lap + 5
JOIN laps pa ON pa.raceId = a.raceId AND pa.driverId = a.driverId AND pa.lap = a.lap - 1
JOIN laps pb ON pb.raceId = a.raceId AND pb.driverId = b.driverId AND pb.lap = a.lap - 1
LEFT JOIN laps qa ON qa.raceId = a.raceId AND qa.driverId = a.driverId AND qa.lap = b.lap + 1
LEFT JOIN laps qb ON qb.raceId = a.raceId AND qb.driverId = b.driverId AND qb.lap = b.lap + 1
WHERE pa.position - pb.position BETWEEN 1 AND 3
  AND NOT EXISTS (SELECT 1 FROM stops x WHERE x.raceId = a.raceId AND x.lap BETWEEN a.lap AND b.lap + 1
                  AND (x.driverId = a.driverId AND x.lap <> a.lap OR x.driverId = b.driverId AND x.lap <> b.lap))
