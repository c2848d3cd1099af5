-- Places gained from the grid slot to the end of lap 1.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), lap1 AS (SELECT DISTINCT * FROM lap_times)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.grid, l.position AS lap1_position,
       s.grid - l.position AS gain
FROM stored s JOIN lap1 l ON s.raceId = l.raceId AND s.driverId = l.driverId
WHERE s.grid >= 1 AND l.lap = 1 AND l.position IS NOT NULL
