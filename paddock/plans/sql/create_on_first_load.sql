-- A first load stores every lap row.
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, 'ergast' AS data_source
FROM lap_times
