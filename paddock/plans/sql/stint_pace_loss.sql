-- The median slope between any two laps of a stint; lap 1 and laps with a stop left out.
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
, stints AS (
    SELECT raceId, driverId, CAST(row_number() OVER (PARTITION BY raceId, driverId ORDER BY is_final, end_lap) AS INTEGER) AS stint,
           CAST(start_lap AS INTEGER) AS start_lap, CAST(end_lap AS INTEGER) AS end_lap
    FROM bounded WHERE start_lap <= end_lap
), laps AS (
    SELECT DISTINCT s.*, l.lap, l.milliseconds FROM stints s
    JOIN lap_times l ON l.raceId = s.raceId AND l.driverId = s.driverId AND l.lap BETWEEN s.start_lap AND s.end_lap
    WHERE l.milliseconds IS NOT NULL AND l.lap <> 1
      AND NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap)
)
SELECT a.raceId AS race_id, a.driverId AS driver_id, a.stint, a.start_lap, a.end_lap,
       count(DISTINCT a.lap) + 1 AS timed_laps, median((b.milliseconds - a.milliseconds) / (b.lap - a.lap)) AS loss_ms
FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.stint = a.stint AND b.lap > a.lap
GROUP BY ALL
