-- Defect counts of the raw results feed, one row per check.
WITH pairs AS (
    SELECT raceId, driverId FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL
    GROUP BY raceId, driverId HAVING count(DISTINCT resultId) >= 2
), flagged AS (
    SELECT r.*,
           r.raceId IS NOT NULL AND r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) AS orphan_race,
           r.driverId IS NOT NULL AND r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) AS orphan_driver,
           r.constructorId IS NOT NULL AND r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) AS orphan_constructor,
           EXISTS (SELECT 1 FROM pairs p WHERE p.raceId = r.raceId AND p.driverId = r.driverId) AS reissued
    FROM results r
)
SELECT 'rows' AS check_name, count(*) AS failing_rows FROM results
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results))
UNION ALL SELECT 'null_race_id', count(*) FILTER (WHERE raceId IS NULL) FROM results
UNION ALL SELECT 'null_driver_id', count(*) FILTER (WHERE driverId IS NULL) FROM results
UNION ALL SELECT 'repeated_pairs', count(*) FILTER (WHERE reissued) FROM flagged
UNION ALL SELECT 'orphan_race', count(*) FILTER (WHERE orphan_race) FROM flagged
UNION ALL SELECT 'orphan_driver', count(*) FILTER (WHERE orphan_driver) FROM flagged
UNION ALL SELECT 'orphan_constructor', count(*) FILTER (WHERE orphan_constructor) FROM flagged
UNION ALL SELECT 'bad_position', count(*) FILTER (WHERE position < 1) FROM results
