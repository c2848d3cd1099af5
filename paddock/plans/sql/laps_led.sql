-- Distinct recorded laps completed in first place, per race and driver.
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps_led
FROM (SELECT DISTINCT * FROM lap_times) WHERE position = 1
GROUP BY raceId, driverId
