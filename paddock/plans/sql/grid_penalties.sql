-- Entries that started further back than they qualified.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), q AS (SELECT DISTINCT * FROM qualifying WHERE position IS NOT NULL)
SELECT s.raceId AS race_id, s.driverId AS driver_id, q.position AS qualifying_position, s.grid,
       s.grid - q.position AS places_lost
FROM stored s JOIN q ON s.raceId = q.raceId AND s.driverId = q.driverId
WHERE s.grid >= 1 AND s.grid > q.position
