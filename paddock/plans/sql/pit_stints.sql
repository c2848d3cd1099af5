-- Stints between pit stops for every stored result with at least one lap.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), entries AS (
    SELECT raceId, driverId, laps FROM stored WHERE laps >= 1
), stops AS (
    SELECT DISTINCT p.raceId, p.driverId, p.lap FROM pit_stops p
    JOIN entries e ON p.raceId = e.raceId AND p.driverId = e.driverId
    WHERE p.lap IS NOT NULL
), ends AS (
    SELECT raceId, driverId, lap AS end_lap, 0 AS is_final FROM stops
    UNION ALL
    SELECT raceId, driverId, laps AS end_lap, 1 AS is_final FROM entries
), bounded AS (
    SELECT raceId, driverId, is_final, end_lap,
           coalesce(lag(end_lap) OVER (PARTITION BY raceId, driverId ORDER BY is_final, end_lap), 0) + 1 AS start_lap
    FROM ends
)
SELECT raceId AS race_id, driverId AS driver_id,
       CAST(row_number() OVER (PARTITION BY raceId, driverId ORDER BY is_final, end_lap) AS INTEGER) AS stint,
       CAST(start_lap AS INTEGER) AS start_lap, CAST(end_lap AS INTEGER) AS end_lap,
       CAST(end_lap - start_lap + 1 AS INTEGER) AS laps
FROM bounded WHERE start_lap <= end_lap
