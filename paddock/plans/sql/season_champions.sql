-- Drivers on top of each season's standings.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), t AS (
    SELECT CAST(r.year AS INTEGER) AS race_year, s.driverId AS driver_id, sum(s.points) AS points,
           count(*) FILTER (WHERE s.position = 1) AS wins
    FROM stored s JOIN races r ON s.raceId = r.raceId GROUP BY r.year, s.driverId
), ranked AS (SELECT *, rank() OVER (PARTITION BY race_year ORDER BY points DESC) AS standing FROM t)
SELECT k.race_year, k.driver_id, d.forename || ' ' || d.surname AS driver_name, k.points, k.wins
FROM ranked k LEFT JOIN drivers d ON k.driver_id = d.driverId WHERE k.standing = 1
