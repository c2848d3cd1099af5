-- Scored rows before the later results delivery that differ from those after it.
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM results)
    WHERE rn = 1
), later AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM result_updates)
    WHERE rn = 1
), merged AS (
    SELECT * FROM first f
    WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.resultId = f.resultId AND l.raceId = f.raceId)
    UNION ALL SELECT * FROM later
), corrected AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn FROM merged)
    WHERE rn = 1
), known AS (
    SELECT 'old' AS side, * FROM first UNION ALL SELECT 'new', * FROM corrected
), scored AS (
    SELECT s.side, s.raceId, s.driverId, s.position, CAST(trunc(s.points) AS INTEGER) AS points
    FROM known s
    JOIN drivers d ON s.driverId = d.driverId
    JOIN constructors c ON s.constructorId = c.constructorId
    JOIN races ra ON s.raceId = ra.raceId
    WHERE s.position <= 10
)
SELECT coalesce(o.raceId, n.raceId) AS race_id, coalesce(o.driverId, n.driverId) AS driver_id,
       CASE WHEN n.raceId IS NULL THEN 'stale' WHEN o.raceId IS NULL THEN 'missing' ELSE 'changed' END AS state,
       o.position AS table_position, n.position AS current_position, o.points AS table_points, n.points AS current_points
FROM (SELECT * FROM scored WHERE side = 'old') o
FULL JOIN (SELECT * FROM scored WHERE side = 'new') n ON o.raceId = n.raceId AND o.driverId = n.driverId
WHERE o.position IS DISTINCT FROM n.position OR o.points IS DISTINCT FROM n.points
