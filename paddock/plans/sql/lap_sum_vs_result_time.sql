-- Timed results next to the sum of their recorded laps (when laps 1..laps are all timed).
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1
), laps AS (SELECT DISTINCT * FROM lap_times), per AS (
    SELECT raceId, driverId, count(*) AS n, count(DISTINCT lap) AS nd, count(milliseconds) AS timed,
           min(lap) AS lo, max(lap) AS hi, sum(CAST(milliseconds AS BIGINT)) AS total
    FROM laps GROUP BY raceId, driverId
), joined AS (
    SELECT s.raceId, s.driverId, s.milliseconds AS result_ms, s.laps, coalesce(p.n, 0) AS laps_recorded,
           CASE WHEN p.n = s.laps AND p.nd = s.laps AND p.timed = s.laps AND p.lo = 1 AND p.hi = s.laps
                THEN p.total END AS lap_sum_ms
    FROM stored s LEFT JOIN per p ON s.raceId = p.raceId AND s.driverId = p.driverId
    WHERE s.milliseconds IS NOT NULL
)
SELECT raceId AS race_id, driverId AS driver_id, result_ms, laps, laps_recorded, lap_sum_ms,
       lap_sum_ms - result_ms AS diff_ms
FROM joined
