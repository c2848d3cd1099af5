-- Full result sheet of every race.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT s.raceId AS race_id, CAST(r.year AS INTEGER) AS race_year, r.name AS race_name,
       s.positionOrder AS position_order, s.positionText AS position_text, s.driverId AS driver_id,
       d.forename || ' ' || d.surname AS driver_name, c.name AS team_name, s.laps, s.time, s.points
FROM stored s JOIN races r ON s.raceId = r.raceId
LEFT JOIN drivers d ON s.driverId = d.driverId
LEFT JOIN constructors c ON s.constructorId = c.constructorId
ORDER BY race_id, position_order
