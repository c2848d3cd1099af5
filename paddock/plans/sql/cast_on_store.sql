-- Scored points next to their stored integer form (truncated toward zero).
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
), scored AS (
    SELECT CAST(ra.year AS INTEGER) AS race_year, c.name AS team_name, s.driverId AS driver_id,
           d.forename || ' ' || d.surname AS driver_name, s.raceId AS race_id, s.position, s.points,
           CAST(11 - s.position AS INTEGER) AS calculated_points
    FROM stored s JOIN drivers d ON s.driverId = d.driverId
    JOIN constructors c ON s.constructorId = c.constructorId
    JOIN races ra ON s.raceId = ra.raceId
    WHERE s.position <= 10
)
SELECT race_id, driver_id, points, CAST(trunc(points) AS INTEGER) AS stored_points FROM scored
