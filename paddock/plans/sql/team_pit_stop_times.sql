-- Per season and team: timed stops, fastest and median stop time.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), pits AS (SELECT DISTINCT * FROM pit_stops WHERE milliseconds IS NOT NULL)
SELECT CAST(r.year AS INTEGER) AS race_year, s.constructorId AS constructor_id, count(*) AS stops,
       min(p.milliseconds) AS fastest_ms, CAST(median(p.milliseconds) AS DOUBLE) AS median_ms
FROM pits p
JOIN stored s ON p.raceId = s.raceId AND p.driverId = s.driverId
JOIN races r ON p.raceId = r.raceId
GROUP BY r.year, s.constructorId
