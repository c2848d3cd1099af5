-- Entries, retirements and retirement share per season and team.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT CAST(r.year AS INTEGER) AS race_year, s.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE s.positionText = 'R') AS retirements,
       CAST(count(*) FILTER (WHERE s.positionText = 'R') AS DOUBLE) / count(*) AS retirement_rate
FROM stored s JOIN races r ON s.raceId = r.raceId GROUP BY r.year, s.constructorId
