-- Running season points after each race entered.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
)
SELECT CAST(r.year AS INTEGER) AS race_year, s.driverId AS driver_id, s.raceId AS race_id, r.date AS race_date,
       sum(s.points) OVER (PARTITION BY s.driverId, r.year ORDER BY r.date, s.raceId
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date
FROM stored s JOIN races r ON s.raceId = r.raceId
