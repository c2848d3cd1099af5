-- Each kept result with a place and its score.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT raceId AS race_id, driverId AS driver_id, position, CAST(11 - position AS INTEGER) AS calculated_points
FROM stored WHERE position IS NOT NULL
