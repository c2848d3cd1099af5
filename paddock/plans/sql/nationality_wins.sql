-- Wins and distinct winners per driver nationality.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT d.nationality, count(*) AS wins, count(DISTINCT s.driverId) AS winners
FROM stored s JOIN drivers d ON s.driverId = d.driverId WHERE s.position = 1
GROUP BY d.nationality
