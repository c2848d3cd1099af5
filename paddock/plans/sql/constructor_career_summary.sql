-- Totals per team.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT s.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE s.position = 1) AS wins,
       count(*) FILTER (WHERE s.position BETWEEN 1 AND 3) AS podiums,
       sum(s.points) AS points, count(DISTINCT r.year) AS seasons,
       CAST(min(r.year) AS INTEGER) AS first_year, CAST(max(r.year) AS INTEGER) AS last_year
FROM stored s LEFT JOIN races r ON s.raceId = r.raceId
GROUP BY s.constructorId
