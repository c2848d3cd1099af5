-- Create-if-absent leaves an existing results table as loaded.
WITH stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results)
    WHERE rn = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points,
       laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLaptime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, 'ergast' AS data_source
FROM stored
