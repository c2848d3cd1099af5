-- Elapsed time after each lap (laps 1..n all timed) and gap to the quickest at that lap.
WITH laps AS (SELECT DISTINCT * FROM lap_times), run AS (
    SELECT raceId, driverId, lap,
           sum(CAST(milliseconds AS BIGINT)) FILTER (WHERE milliseconds IS NOT NULL AND lap >= 1)
               OVER (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed_ms,
           count(*) FILTER (WHERE milliseconds IS NOT NULL AND lap >= 1)
               OVER (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timed
    FROM laps
), defined AS (SELECT * FROM run WHERE lap >= 1 AND timed = lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM defined
