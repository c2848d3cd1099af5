-- Team championship table per season with shared ranks.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), t AS (
    SELECT CAST(r.year AS INTEGER) AS race_year, s.constructorId AS constructor_id, sum(s.points) AS points,
           count(*) FILTER (WHERE s.position = 1) AS wins, count(*) AS entries
    FROM stored s JOIN races r ON s.raceId = r.raceId GROUP BY r.year, s.constructorId
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC) AS INTEGER) AS standing FROM t
