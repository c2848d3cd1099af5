-- Kaplan-Meier estimate of retirements per season, counted lap by lap.
WITH stored AS (
    SELECT r.* FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL) r
    WHERE rn = 1
), entries AS (
    SELECT year AS race_year, positionText = 'R' AS retired, CAST(laps AS BIGINT) + (positionText = 'R')::BIGINT AS lap
    FROM stored JOIN races USING (raceId)
), counted AS (
    SELECT race_year, lap, count(*) AS retirements,
           (SELECT count(*) FROM entries x WHERE x.race_year = e.race_year AND x.lap >= e.lap) AS at_risk
    FROM entries e WHERE retired GROUP BY race_year, lap
)
SELECT race_year, lap, at_risk, retirements, retirements / at_risk AS risk,
       product(1 - retirements / at_risk) OVER (PARTITION BY race_year ORDER BY lap) AS still_running
FROM counted
