-- Per race and driver: stops (stop text as an integer), total and longest time, first stop lap.
WITH pits AS (
    SELECT *, TRY_CAST(stop AS INTEGER) AS stop_no FROM pit_stops
), one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop_no
                                     ORDER BY milliseconds NULLS LAST, lap NULLS LAST) AS rn
        FROM pits)
    WHERE rn = 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(stop_no) AS stops,
       sum(CAST(milliseconds AS BIGINT)) AS total_ms, max(milliseconds) AS longest_ms,
       min(lap) AS first_stop_lap
FROM one GROUP BY raceId, driverId
