-- Runs of consecutive seasons a driver entered for the same team.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), t AS (
    SELECT DISTINCT s.driverId, s.constructorId, CAST(r.year AS INTEGER) AS y
    FROM stored s JOIN races r ON s.raceId = r.raceId
), i AS (
    SELECT *, y - row_number() OVER (PARTITION BY driverId, constructorId ORDER BY y) AS island FROM t
)
SELECT driverId AS driver_id, constructorId AS constructor_id, min(y) AS first_year, max(y) AS last_year,
       CAST(max(y) - min(y) + 1 AS INTEGER) AS seasons
FROM i GROUP BY driverId, constructorId, island
