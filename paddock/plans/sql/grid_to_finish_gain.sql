-- Places gained from grid to finish over classified finishes from a grid slot.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT driverId AS driver_id, count(*) AS counted, avg(grid - position) AS avg_gain,
       max(grid - position) AS best_gain
FROM stored WHERE grid >= 1 AND position >= 1 GROUP BY driverId
