-- First winning race per driver and age in days on that day.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), w AS (
    SELECT s.driverId, s.raceId, r.date,
           row_number() OVER (PARTITION BY s.driverId ORDER BY r.date, s.raceId) AS k
    FROM stored s JOIN races r ON s.raceId = r.raceId WHERE s.position = 1
)
SELECT w.driverId AS driver_id, w.raceId AS race_id, CAST(w.date AS DATE) AS race_date,
       CAST(CAST(w.date AS DATE) - d.dob AS INTEGER) AS age_days
FROM w LEFT JOIN drivers d ON w.driverId = d.driverId WHERE w.k = 1
